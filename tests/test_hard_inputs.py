"""Inputs that are valid or ordinarily broken and must neither fail a job nor lose rows."""

import pytest
from pyspark.sql import functions as F

from mediaflow.functions.literals import as_double
from mediaflow.functions.ordering import distributed_row_number
from mediaflow.operators.entities import dump_line_errors, scan_triples
from mediaflow.operators.extract import extract_ocr
from mediaflow.sources.decode import decode_messages
from mediaflow.sources.store import Store, new_store_root

S, P = "<http://kb.example/resource/X>", "<http://p>"


def test_numbers_of_one_large_programme_are_complete(spark):
    rows = spark.range(50_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 64).alias("text"), F.lit(1).alias("program"))
    found = distributed_row_number(rows.repartition(8), [F.col("k")], "seq")
    numbered = [r.k for r in found.orderBy("seq").collect()]
    assert numbered == sorted(r.k for r in rows.collect())
    assert found.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()[:] == (1, 50_000, 50_000)


def test_every_dump_line_is_a_triple_or_an_error(spark):
    # Made-up lines; None marks those that are no statement.
    cases = {
        f'{S} {P} "{"long " * 20_000}"@en .': "long " * 20_000,
        f'{S} {P} "{chr(92)}"{"a" * 50_000}{chr(92)}n" .': '"' + "a" * 50_000 + "\n",
        f"{S} {P} <http://x/caf\\u00E9> .": "http://x/café",
        f'{S} {P} "a b\u0085c" .': "a b\u0085c",
        f'{S} {P} "\\uD83D\\uDE00" .': None,
        f'{S} {P} "\\U00110000" .': None,
        f'{S} {P} "\\U0001F600" .': "😀",
        f'{S} {P} "\\\\uD83D" .': "\\uD83D",
        f'{S} {P} "open .': None,
    }
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate([*cases, "\t", " \t# note"])],
                                  "file string, line_no long, line string")
    triples = {r.line_no: r.object for r in scan_triples(lines).collect()}
    errors = {r.line_no for r in dump_line_errors(lines).collect()}
    assert triples == {i: o for i, o in enumerate(cases.values()) if o is not None}
    assert errors == {i for i, o in enumerate(cases.values()) if o is None}


def test_one_bad_message_leaves_the_others(spark):
    texts = {"good": "<http://s\\u00E9> <http://p> 'v' .", "bad": '<http://s> <http://p> "\\uD83D\\uDE00" .'}
    messages = spark.createDataFrame([(k, "newsfeed", t.encode()) for k, t in texts.items()], "msg_id string, topic string, value binary")
    decoded = decode_messages(messages.withColumn("received_at", F.current_timestamp())).collect()
    assert [r.subject for r in decoded if r.row_kind == "quad"] == ["http://sé"]
    assert {r.msg_id: r.reason for r in decoded if r.row_kind == "status"} == {"good": None, "bad": "syntax"}


def test_screen_texts_with_long_positions_have_no_start(spark):
    ma, video = "http://www.w3.org/ns/ma-ont#", "http://tv.example/prog/1/video"
    payload = (f"<http://tv.example/prog/1> <{ma}hasTrack> <{video}> . <{video}> a <{ma}VideoTrack> ; "
               "<http://rdfs.org/sioc/ns#content> '12,NEWS', '1234567890123456,A', '12345678901234567890,B' .")
    messages = spark.createDataFrame([("m", "ocr", payload.encode())], "msg_id string, topic string, value binary")
    quads = decode_messages(messages.withColumn("received_at", F.current_timestamp())).where("row_kind = 'quad'")
    found = {r.text: (r.url.removeprefix(f"{video}/-/"), r.start_time is None) for r in extract_ocr(quads).collect()}
    assert found == {"NEWS": ("1073741871500", False), "A": ("p1234567890123456", True), "B": ("p12345678901234567890", True)}


@pytest.mark.parametrize("text", ["\t12.5", "\n12.5 ", "12.5\r\n"])
def test_numbers_are_trimmed(spark, text):
    assert spark.createDataFrame([(text,)], "v string").select(as_double("v")).first()[0] == 12.5


def test_a_write_that_failed_midway_can_be_repeated(spark):
    store = Store(spark, new_store_root(spark))
    store.write("t", spark.range(1))
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.write("t", broken)
    assert store.read("t").count() == 1
    assert store.write("t", spark.range(5)).count() == store.read("t").count() == 5
