"""Knowledge-base dumps to per-language entity records.

Dump lines are parsed as N-Triples on the JVM with one regular expression; only
the rare lines that carry backslash escapes go through a vectorised Python
helper.  Line order matters (the last label wins, lists keep first-seen order),
so every triple carries ``position = (file_rank, line_no)`` from the start and
the folds are order-aware aggregates (``max_by``, ``min`` of position), which
combine map-side and do not need sorted input.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaflow import vocab
from mediaflow.functions.iri import canonical_iri, is_main_entity
from mediaflow.shipping import ship_package
from mediaflow.sources.trig import parse_ntriples_line

# N-Triples terms (Java regular expressions).  Escapes of surrogates and of numbers beyond Unicode are not
# characters.  The loops are possessive, which Java runs without recursion, so terms may have any length.
_ESCAPED = (
    r"\\u(?![dD][89a-fA-F])[0-9A-Fa-f]{4}"
    r"|\\U(?:0000(?![dD][89a-fA-F])|000[1-9a-fA-F]|0010)[0-9A-Fa-f]{4}"
)
_IRI = r"<(?:[^<>\"{}|^`\\\x00-\x20]++|" + _ESCAPED + ")*+>"
_BNODE = r"_:[\p{L}\p{N}_](?:[\p{L}\p{N}_.\-]*[\p{L}\p{N}_\-])?"
_LITERAL = (
    r"\"(?:[^\"\\\n\r]++|\\[tbnrf\"'\\]|" + _ESCAPED + r")*+\""
    r"(?:@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*|\^\^" + _IRI + r")?"
)
STATEMENT = (
    r"^[ \t]*(" + _IRI + "|" + _BNODE + r")[ \t]*(" + _IRI + r")[ \t]*("
    + _IRI + "|" + _BNODE + "|" + _LITERAL + r")[ \t]*\.[ \t]*(?:#.*)?$"
)
_LIT_PARTS = r"(?s)^\"(.*)\"(?:@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)|\^\^<(.*)>)?$"

TRIPLE_SCHEMA = (
    "file string, file_rank int, line_no bigint, subject string, predicate string, object string, "
    "object_kind string, datatype string, lang string"
)


def _classify(kb_lines: DataFrame) -> DataFrame:
    return kb_lines.select(
        "file", "line_no", "line",
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("line").rlike(r"^\s*#"), F.lit("comment"))
        .when(F.col("line").rlike(STATEMENT), F.lit("triple"))
        .otherwise(F.lit("error")).alias("line_kind"),
    )


def file_ranks(kb_lines: DataFrame) -> DataFrame:
    """(file, file_rank): files ranked by ascending name; one row per file."""
    files = kb_lines.select("file").distinct()
    return files.select("file", F.dense_rank().over(Window.orderBy("file")).cast("int").alias("file_rank"))


_PARSED = T.StructType([T.StructField(n, T.StringType()) for n in
                        ("subject", "predicate", "object", "object_kind", "datatype", "lang")])


@F.pandas_udf(_PARSED)
def _parse_escaped(lines: pd.Series) -> pd.DataFrame:
    rows = []
    for line in lines:
        parsed = parse_ntriples_line(line)
        rows.append(parsed if parsed is not None else (None,) * 6)
    return pd.DataFrame(rows, columns=["subject", "predicate", "object", "object_kind", "datatype", "lang"])


def _terms(lines: DataFrame) -> DataFrame:
    """Triples of the lines without escapes.

    A statement is rewritten as its three terms, one on each row, so each line is matched once: filters on the terms
    are not moved ahead of ``explode``, where they would match the line again.
    """
    rewritten = F.regexp_replace("line", STATEMENT, "$1\n$2\n$3\n")
    t = lines.select("file", "line_no", "line", F.explode(F.array(rewritten)).alias("terms")).where("terms != line")
    t = t.select("file", "line_no", *[F.split("terms", "\n")[i].alias(name) for i, name in enumerate("spo")])

    def unbracket(c: str) -> Column:
        return F.expr(f"substring({c}, 2, length({c}) - 2)")

    kind = F.when(F.col("o").startswith("<"), F.lit("iri")).when(F.col("o").startswith("_:"), F.lit("blank")).otherwise(
        F.lit("literal"))
    return t.select(
        "file", "line_no",
        F.when(F.col("s").startswith("<"), unbracket("s")).otherwise(F.col("s")).alias("subject"),
        unbracket("p").alias("predicate"),
        F.when(kind == "iri", unbracket("o")).when(kind == "blank", F.col("o"))
        .otherwise(F.regexp_extract("o", _LIT_PARTS, 1)).alias("object"),
        kind.alias("object_kind"),
        F.when(kind == "literal", F.nullif(F.regexp_extract("o", _LIT_PARTS, 3), F.lit(""))).alias("datatype"),
        F.when(kind == "literal", F.nullif(F.regexp_extract("o", _LIT_PARTS, 2), F.lit(""))).alias("lang"),
    )


def scan_triples(kb_lines: DataFrame) -> DataFrame:
    """Triples of every line that is one N-Triples statement, with (file_rank, line_no)."""
    has_escape = F.col("line").contains("\\")
    ship_package(kb_lines.sparkSession)
    escaped = kb_lines.where(has_escape).where(F.col("line").rlike(STATEMENT))
    escaped = escaped.select("file", "line_no", _parse_escaped("line").alias("t")).select(
        "file", "line_no", "t.*").where(F.col("subject").isNotNull())
    triples = _terms(kb_lines.where(~has_escape)).unionByName(escaped)
    return triples.join(file_ranks(kb_lines), "file").select(*[c.split(" ")[0] for c in TRIPLE_SCHEMA.split(", ")])


def dump_line_errors(kb_lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor comments and do not parse as one statement."""
    return _classify(kb_lines).where(F.col("line_kind") == "error").select("file", "line_no", "line")


def annotated_entities(mentions: DataFrame) -> DataFrame:
    """Distinct non-null entity IRIs of stored annotations, exactly as stored."""
    return mentions.where(F.col("entity_url").isNotNull()).select("entity_url").distinct()


def canonical_iris(mentions: DataFrame) -> DataFrame:
    """(entity_url, canonical, changed) for every distinct stored entity IRI."""
    e = annotated_entities(mentions)
    c = canonical_iri("entity_url")
    return e.select("entity_url", c.alias("canonical"), (c != F.col("entity_url")).alias("changed"))


def canonical_entity_set(entities: DataFrame) -> DataFrame:
    """(entity_url, variants): distinct canonical IRIs and how many raw IRIs map to each."""
    return entities.select(canonical_iri("entity_url").alias("canonical"), "entity_url").groupBy(
        F.col("canonical").alias("entity_url")).agg(F.count_distinct("entity_url").cast("bigint").alias("variants"))


def main_entity_flags(triples: DataFrame) -> DataFrame:
    """(subject, is_main) for the distinct subjects of a dump."""
    return triples.select("subject").distinct().select("subject", is_main_entity("subject").alias("is_main"))


def wanted_triples(triples: DataFrame, wanted: DataFrame) -> DataFrame:
    """Main-entity triples whose raw or canonical subject is wanted (all of them if none is wanted).

    Two equi left joins against the distinct wanted set; an OR of two
    equalities in one join would plan a nested loop.
    """
    w = wanted.select(F.col(wanted.columns[0]).alias("w")).where(F.col("w").isNotNull()).distinct()
    main = with_canonical_subject(triples.where(is_main_entity("subject")))
    raw_hit = w.select(F.col("w").alias("subject"), F.lit(True).alias("_raw"))
    can_hit = w.select(F.col("w").alias("entity_url"), F.lit(True).alias("_can"))
    no_wanted = w.select(F.count(F.lit(1))).scalar() == 0
    joined = main.join(raw_hit, "subject", "left").join(can_hit, "entity_url", "left")
    kept = joined.where(F.col("_raw").isNotNull() | F.col("_can").isNotNull() | no_wanted)
    return kept.select("file", "file_rank", "line_no", "subject", "entity_url", "predicate", "object",
                       "object_kind", "lang")


def entity_labels(wt: DataFrame, lang: str = "en") -> DataFrame:
    """Per entity, the label tagged exactly ``lang`` at the greatest position."""
    labels = wt.where((F.col("predicate") == vocab.RDFS_LABEL) & (F.col("object_kind") == "literal")
                      & (F.col("lang") == lang))
    return labels.groupBy("entity_url").agg(F.max_by("object", F.struct("file_rank", "line_no")).alias("label"))


def _first_seen_list(rows: DataFrame, name: str) -> DataFrame:
    firsts = rows.groupBy("entity_url", "object").agg(F.min(F.struct("file_rank", "line_no")).alias("pos"))
    return firsts.groupBy("entity_url").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "object"))), lambda x: x["object"]).alias(name))


def entity_types(wt: DataFrame) -> DataFrame:
    """Per entity, its distinct rdf:type IRIs in first-seen order."""
    rows = wt.where((F.col("predicate") == vocab.RDF_TYPE) & (F.col("object_kind") == "iri"))
    return _first_seen_list(rows, "types")


def entity_depictions(wt: DataFrame) -> DataFrame:
    """Per entity, depictions and thumbnails as one distinct list in first-seen order."""
    rows = wt.where(F.col("predicate").isin(vocab.FOAF_DEPICTION, vocab.KB_THUMBNAIL) & (F.col("object_kind") == "iri"))
    return _first_seen_list(rows, "depictions")


def dump_entities(wt: DataFrame, lang: str = "en") -> DataFrame:
    """(url, label, types, depictions) for every entity with a wanted triple."""
    ents = wt.select(F.col("entity_url")).distinct()
    return (
        ents.join(entity_labels(wt, lang), "entity_url", "left")
        .join(entity_types(wt), "entity_url", "left")
        .join(entity_depictions(wt), "entity_url", "left")
        .withColumnRenamed("entity_url", "url")
    )


def _append_unseen(old: Column, new: Column) -> Column:
    base = F.coalesce(old, F.array().cast("array<string>"))
    add = F.coalesce(new, F.array().cast("array<string>"))
    return F.concat(base, F.filter(add, lambda x: ~F.array_contains(base, x)))


def merge_entities(store: DataFrame, dump: DataFrame, lang: str = "en") -> DataFrame:
    """Merge dump entities of ``lang`` into the stored table; other languages pass through.

    A dump label replaces the stored one; lists keep stored values and gain
    unseen dump values in dump order.
    """
    stored = store.dropDuplicates(["url", "lang"]).select("url", "lang", "label", "types", "depictions")
    same = stored.where(F.col("lang") == lang).withColumn("_stored", F.lit(True))
    other = stored.where(F.col("lang") != lang).withColumn("is_new", F.lit(False))
    d = dump.select("url", F.col("label").alias("d_label"), F.col("types").alias("d_types"),
                    F.col("depictions").alias("d_depictions"), F.lit(True).alias("_dump"))
    merged = same.join(d, "url", "full_outer").select(
        "url",
        F.lit(lang).alias("lang"),
        F.coalesce("d_label", "label").alias("label"),
        F.when(F.col("_dump").isNull(), F.col("types")).otherwise(_append_unseen(F.col("types"), F.col("d_types"))).alias("types"),
        F.when(F.col("_dump").isNull(), F.col("depictions")).otherwise(
            _append_unseen(F.col("depictions"), F.col("d_depictions"))).alias("depictions"),
        F.col("_stored").isNull().alias("is_new"),
    )
    return merged.unionByName(other)


def entity_load_summary(wt: DataFrame, files: DataFrame, wanted: DataFrame, lang: str = "en") -> DataFrame:
    """Per dump file: upserts, labels, labels in ``lang``, types, depictions and missing wanted IRIs."""
    w = wanted.select(F.col(wanted.columns[0]).alias("w")).where(F.col("w").isNotNull()).distinct()
    n_wanted = w.select(F.count(F.lit(1))).scalar()
    counts = wt.groupBy("file").agg(
        F.count_distinct("entity_url").alias("upserts"),
        F.count_if(F.col("predicate") == vocab.RDFS_LABEL).alias("labels"),
        F.count_if((F.col("predicate") == vocab.RDFS_LABEL) & (F.col("lang") == lang)).alias("labels_in_lang"),
        F.count_if(F.col("predicate") == vocab.RDF_TYPE).alias("types"),
        F.count_if(F.col("predicate").isin(vocab.FOAF_DEPICTION, vocab.KB_THUMBNAIL)).alias("depictions"),
    )
    matched = matched_wanted(wt, w).groupBy("file").agg(F.count(F.lit(1)).alias("matched"))
    out = files.select("file").distinct().join(counts, "file", "left").join(matched, "file", "left")
    return out.select(
        "file",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("upserts", "labels", "labels_in_lang", "types", "depictions")],
        (F.lit(n_wanted) - F.coalesce("matched", F.lit(0))).cast("bigint").alias("missing"),
    )


def matched_wanted(wt: DataFrame, w: DataFrame) -> DataFrame:
    """Distinct (file, wanted IRI) pairs matched by a kept triple's raw or canonical subject.

    Both spellings come out of one pass (``explode`` of a two-element array),
    so the triples are read once.
    """
    forms = wt.select("file", F.explode(F.array_distinct(F.array("subject", "entity_url"))).alias("w")).distinct()
    return forms.join(w, "w", "left_semi").select("file", F.col("w").alias("entity_url"))


def with_canonical_subject(triples: DataFrame) -> DataFrame:
    """Triples with ``entity_url``, the canonical spelling of the subject (computed once)."""
    if "entity_url" in triples.columns:
        return triples
    return triples.withColumn("entity_url", canonical_iri("subject"))


def missing_entities(triples: DataFrame, files: DataFrame, wanted: DataFrame) -> DataFrame:
    """(file, entity_url): wanted IRIs that no main-entity triple of the file matches."""
    main = with_canonical_subject(triples.where(is_main_entity("subject"))).select("file", "subject", "entity_url")
    return missing_from_files(main, files, wanted)


def missing_from_files(main: DataFrame, files: DataFrame, wanted: DataFrame) -> DataFrame:
    """As :func:`missing_entities`, from triples that are known to be about main entities.

    Each wanted IRI is paired with every file name (the file list is one small
    array, one entry per dump file), then matched pairs are removed with an
    anti-join.
    """
    w = wanted.select(F.col(wanted.columns[0]).alias("w")).where(F.col("w").isNotNull()).distinct()
    file_list = files.select("file").distinct().agg(F.collect_list("file")).scalar()
    pairs = w.select(F.explode(file_list).alias("file"), F.col("w").alias("entity_url"))
    return pairs.join(matched_wanted(main, w), ["file", "entity_url"], "left_anti")


def annotations_enriched(mentions: DataFrame, entity_store: DataFrame, lang: str = "en") -> DataFrame:
    """Every stored annotation with the entity's label and types in ``lang`` (by canonical IRI)."""
    ents = entity_store.where(F.col("lang") == lang).dropDuplicates(["url", "lang"]).select(
        F.col("url").alias("_canon"), F.col("label").alias("entity_label"), F.col("types").alias("entity_types"))
    m = mentions.select("resource_url", "entity_url", "mention_date", canonical_iri("entity_url").alias("_canon"))
    return m.join(ents, "_canon", "left").select("resource_url", "entity_url", "mention_date", "entity_label", "entity_types")


def entity_mentions_lookup(mentions: DataFrame, media: DataFrame, entity_store: DataFrame, entities: DataFrame) -> DataFrame:
    """Mentions of the given entities (compared canonically): kind, latest date and English label."""
    keys = entities.select(canonical_iri(F.col(entities.columns[0])).alias("_canon")).distinct()
    m = mentions.select("resource_url", "entity_url", "mention_date", canonical_iri("entity_url").alias("_canon"))
    hits = m.join(keys, "_canon", "left_semi").groupBy("resource_url", "entity_url", "_canon").agg(
        F.max("mention_date").alias("mention_date"))
    kinds = media.select(F.col("url").alias("resource_url"), F.col("kind").alias("_kind"))
    labels = entity_store.where(F.col("lang") == "en").dropDuplicates(["url", "lang"]).select(
        F.col("url").alias("_canon"), "label")
    out = hits.join(kinds, "resource_url", "left").join(labels, "_canon", "left")
    kind = F.coalesce(F.col("_kind"), F.when(
        F.col("resource_url").endswith("/subtitles") | F.col("resource_url").endswith("/audio"), F.lit("track")))
    return out.select("entity_url", "resource_url", kind.alias("kind"), "mention_date", "label").orderBy(
        F.col("mention_date").desc_nulls_last(), F.col("resource_url").asc())
