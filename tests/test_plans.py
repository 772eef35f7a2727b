"""Plan shape: no nested-loop or cartesian joins, and Python only where payloads are decoded."""

import os

import pytest

from mediaflow.plans import entities, feeds, lookups, retention


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = {
    "annotations_enriched": entities.annotations_enriched_job,
    "entity_mentions_lookup": entities.entity_mentions_lookup_job,
    "canonical_entity_set": entities.canonical_entity_set_job,
    "cascade_annotations": retention.cascade_annotations_job,
    "cascade_subtitles": retention.cascade_subtitles_job,
    "lookup_segments_by_program": lookups.lookup_segments_by_program_job,
    "program_transcript": lookups.program_transcript_job,
    "batch_text_search": lookups.batch_text_search_job,
    "replayed_messages": feeds.replayed_messages_job,
    "entity_mention_trend": lookups.entity_mention_trend_job,
}
WITH_DECODER = {
    "item_annotations": feeds.item_annotations_job,
    "track_annotations": feeds.track_annotations_job,
    "union_resources": feeds.union_resources_job,
    "message_counters": feeds.message_counters_job,
    "feed_key_load": feeds.feed_key_load_job,
    "wanted_triples": entities.wanted_triples_job,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_store_jobs_stay_on_the_jvm_without_nested_loops(spark, data_dir, name):
    plan = _plan(JVM_ONLY[name](spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", sorted(WITH_DECODER))
def test_feed_jobs_have_no_nested_loops(spark, data_dir, name):
    plan = _plan(WITH_DECODER[name](spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
