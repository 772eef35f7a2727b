"""Jobs that build the per-language entity table from knowledge-base dumps.

The wanted set comes from the stored annotations; dump lines are parsed into
triples with their (file_rank, line_no) position, filtered to wanted main
entities, folded into labels, types and images, and merged into the stored
entity table.  Every step is a DataFrame plan; the only side outputs are the
wanted list, missing lists, the summary and the quarantined lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.operators import entities as ent
from mediaflow.plans import tables
from mediaflow.sources.store import Store, checkpoint_root, new_store_root

WANTED_TRIPLE_COLUMNS = ["file", "line_no", "entity_url", "predicate", "object", "lang"]
ENTITY_COLUMNS = ["url", "lang", "label", "types", "depictions"]


def _wanted(spark: SparkSession, tables_dir: str, wanted: DataFrame | Sequence[str] | None) -> DataFrame:
    """The wanted set as a one-column frame; by default the stored annotations' entities."""
    if wanted is None:
        return ent.annotated_entities(tables.mentions(spark, tables_dir))
    if isinstance(wanted, DataFrame):
        return wanted.select(F.col(wanted.columns[0]).alias("entity_url"))
    return spark.createDataFrame([(w,) for w in dict.fromkeys(wanted)], "entity_url string")


def _current_mentions(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """The annotations that ingestion keeps in the store; the input table if it has none."""
    return store.read("mentions") if store.exists("mentions") else tables.mentions(spark, tables_dir)


def annotated_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct entity IRIs of the stored annotations, exactly as stored."""
    return ent.annotated_entities(tables.mentions(spark, tables_dir))


def canonical_iri_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored entity IRI with its canonical spelling."""
    return ent.canonical_iris(tables.mentions(spark, tables_dir))


def canonical_entity_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical entity set and how many raw spellings merged into each IRI."""
    return ent.canonical_entity_set(ent.annotated_entities(tables.mentions(spark, tables_dir)))


def write_entity_list(entities: DataFrame, path: str) -> None:
    """Write a one-column IRI set as UTF-8 text, one IRI per line, in place of an earlier list at ``path``.

    The list is a new version below ``path``; readers see the earlier one until it is complete.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    entities.select(F.col(entities.columns[0]).alias("value")).where(F.col("value").isNotNull()).write.text(
        Store(entities.sparkSession, folder).new_path(name))


def read_entity_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest list written by :func:`write_entity_list`, or plain text files; a missing list raises an error."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return spark.read.text(Store(spark, folder).path(name) or path).select(F.col("value").alias("entity_url"))


def entity_list_io_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the canonical entity set as a list file and return the list read back."""
    path = path or f"{new_store_root(spark, 'entity-list')}/wanted"
    canon = ent.canonical_entity_set(ent.annotated_entities(tables.mentions(spark, tables_dir)))
    write_entity_list(canon.select("entity_url"), path)
    return read_entity_list(spark, path)


def scan_triples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line that is one N-Triples statement, as a triple with its position."""
    return ent.scan_triples(tables.kb_lines(spark, tables_dir))


def dump_line_errors_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write dump lines that are not blank, not comments and not a valid statement to a side table and return it."""
    store = Store(spark, store_root or new_store_root(spark))
    return store.write("dump_line_errors", ent.dump_line_errors(tables.kb_lines(spark, tables_dir)))


def is_main_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dump subjects flagged when they belong to the main knowledge base."""
    return ent.main_entity_flags(ent.scan_triples(tables.kb_lines(spark, tables_dir)))


def wanted_triples_job(spark: SparkSession, tables_dir: str, wanted=None) -> DataFrame:
    """Dump triples about wanted main entities, keyed by the canonical subject."""
    triples = ent.scan_triples(tables.kb_lines(spark, tables_dir))
    return ent.wanted_triples(triples, _wanted(spark, tables_dir, wanted)).select(*WANTED_TRIPLE_COLUMNS)


def _wanted_triples(spark: SparkSession, tables_dir: str, wanted=None, files: Sequence[str] | None = None) -> DataFrame:
    lines = tables.kb_lines(spark, tables_dir)
    if files is not None:
        lines = lines.where(F.col("file").isin(list(files)))
    return ent.wanted_triples(ent.scan_triples(lines), _wanted(spark, tables_dir, wanted))


def entity_labels_job(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Per wanted entity, the last label tagged exactly ``lang``."""
    return ent.entity_labels(_wanted_triples(spark, tables_dir), lang)


def entity_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wanted entity, its distinct types in first-seen order."""
    return ent.entity_types(_wanted_triples(spark, tables_dir))


def entity_depictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wanted entity, its images and thumbnails in first-seen order."""
    return ent.entity_depictions(_wanted_triples(spark, tables_dir))


def merge_entities_job(spark: SparkSession, tables_dir: str, lang: str = "en", store_root: str | None = None) -> DataFrame:
    """Write the stored entity table with this language's dump data merged in, and return it."""
    dump = ent.dump_entities(_wanted_triples(spark, tables_dir), lang)
    store = Store(spark, store_root or new_store_root(spark))
    return store.write("entities", ent.merge_entities(tables.entity_store(spark, tables_dir), dump, lang))


def entity_load_summary_job(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Per dump file: upserts, labels, labels in ``lang``, types, depictions and missing wanted IRIs."""
    lines = tables.kb_lines(spark, tables_dir)
    wanted = _wanted(spark, tables_dir, None)
    wt = ent.wanted_triples(ent.scan_triples(lines), wanted)
    return ent.entity_load_summary(wt, lines, wanted, lang)


def missing_entities_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Per dump file, the wanted IRIs that none of its main-entity triples matched; one list per file is written."""
    lines = tables.kb_lines(spark, tables_dir)
    store = Store(spark, store_root or new_store_root(spark, "missing-lists"))
    missing = ent.missing_entities(ent.scan_triples(lines), lines, _wanted(spark, tables_dir, None))
    missing = store.write("missing_entities", missing)
    write_missing_lists(missing, store.new_path("missing_lists"))
    return missing


def write_missing_lists(missing: DataFrame, path: str) -> None:
    """One UTF-8 list per dump file (``file=<name>``) in a new folder."""
    missing.select("file", F.col("entity_url").alias("value")).write.partitionBy("file").text(path)


def write_line_errors(store: Store, lines: DataFrame) -> None:
    """Keep the broken lines of dump files, once each; those of files that were loaded before are replaced."""
    errors = ent.dump_line_errors(lines)
    if store.exists("dump_line_errors"):
        errors = errors.unionByName(store.read("dump_line_errors").join(lines.select("file").distinct(), "file", "left_anti"))
    store.write("dump_line_errors", errors)


def store_dump(spark: SparkSession, tables_dir: str, store: Store, wanted_df: DataFrame,
               files: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse dump files (all by default) once: (their lines, the stored triples about wanted entities).

    Broken lines go to their side table.  The triples do not depend on a language, so loads of several languages share them.
    """
    lines = tables.kb_lines(spark, tables_dir)
    if files is not None:
        lines = lines.join(spark.createDataFrame([(f,) for f in dict.fromkeys(files)], "file string"), "file", "left_semi")
    wt = store.write("wanted_triples", ent.wanted_triples(ent.scan_triples(lines), wanted_df))
    write_line_errors(store, lines)
    return lines, wt


def load_entities(
    spark: SparkSession,
    tables_dir: str,
    store: Store,
    lang: str = "en",
    files: Sequence[str] | None = None,
    wanted=None,
    dump: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Load dump files into the store's ``entities`` table for one language.

    Parses the requested files (all by default) as one plan ordered by
    (file_rank, line_no), merges the result into the entity table, and writes
    the per-file summary, a list of missing wanted IRIs for each file and the broken lines beside it.  A
    requested file that is not among the dump files counts as failed and the
    others still load.  ``dump`` is what :func:`store_dump` returned for the same files and wanted
    entities, if they are parsed already.  Returns one row of load counts.
    """
    checkpoint_root(spark)
    present = tables.kb_lines(spark, tables_dir).select("file").distinct()
    if files is not None:
        requested = spark.createDataFrame([(f,) for f in dict.fromkeys(files)], "file string")
        failed = requested.join(present, "file", "left_anti").count()
        loaded = requested.join(present, "file", "left_semi").count()
    else:
        failed = 0
        loaded = present.count()
    if wanted is None:
        wanted = ent.annotated_entities(_current_mentions(spark, tables_dir, store))
    wanted_df = _wanted(spark, tables_dir, wanted)
    # Written once: the folds, the summary and the lists of missing IRIs all read it, each only its columns.
    lines, wt = dump or store_dump(spark, tables_dir, store, wanted_df, files)
    if not store.exists("entities"):
        store.write("entities", tables.entity_store(spark, tables_dir).dropDuplicates(["url", "lang"]).select(
            *ENTITY_COLUMNS), sort_by=["lang", "url"])
    merged = ent.merge_entities(store.read("entities"), ent.dump_entities(wt, lang), lang)
    written = store.write("entities", merged.select(*ENTITY_COLUMNS, "is_new"), sort_by=["lang", "url"])
    store.write(f"entity_load_summary_{lang}", ent.entity_load_summary(wt, lines, wanted_df, lang))
    write_missing_lists(ent.missing_from_files(wt, lines, wanted_df), store.new_path(f"missing_lists_{lang}"))
    counts = written.agg(
        F.count_if(F.col("is_new") & (F.col("lang") == lang)).alias("new_entities"),
        F.count_if(F.col("lang") == lang).alias("entities"),
    )
    return counts.select(
        F.lit(loaded).cast("bigint").alias("files_loaded"),
        F.lit(failed).cast("bigint").alias("files_failed"),
        F.col("new_entities").cast("bigint").alias("new_entities"),
        F.col("entities").cast("bigint").alias("entities"),
    )


def load_entities_job(
    spark: SparkSession, tables_dir: str, lang: str = "en", files: Sequence[str] | None = None,
    wanted=None, store_root: str | None = None,
) -> DataFrame:
    """Load the dump files into a store seeded with the stored entity table; one row of counts."""
    store = Store(spark, store_root or new_store_root(spark, "entities"))
    return load_entities(spark, tables_dir, store, lang, files, wanted)


def refresh_entities_from_annotations_job(
    spark: SparkSession, tables_dir: str, langs: Sequence[str] = ("en", "de"), store_root: str | None = None,
) -> DataFrame:
    """Annotated entities → canonical set → saved wanted list → entity load per language, in order."""
    store = Store(spark, store_root or new_store_root(spark, "entities"))
    canon = ent.canonical_entity_set(ent.annotated_entities(_current_mentions(spark, tables_dir, store)))
    list_path = f"{store.root}/wanted_entities"
    write_entity_list(canon.select("entity_url"), list_path)
    wanted = read_entity_list(spark, list_path)
    n_wanted = wanted.count()
    dump = store_dump(spark, tables_dir, store, wanted)
    rows = []
    for lang in langs:
        r = load_entities(spark, tables_dir, store, lang, None, wanted, dump).first()
        rows.append((lang, n_wanted, r["new_entities"], r["entities"]))
    return spark.createDataFrame(rows, "lang string, wanted bigint, new_entities bigint, entities bigint")


def annotations_enriched_job(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Every stored annotation with its entity's label and types in ``lang``."""
    return ent.annotations_enriched(tables.mentions(spark, tables_dir), tables.entity_store(spark, tables_dir), lang)


def entity_mentions_lookup_job(spark: SparkSession, tables_dir: str, entities=None) -> DataFrame:
    """Mentions of the given entities (default: every entity of the entity table), newest first."""
    keys = (tables.entity_store(spark, tables_dir).select(F.col("url").alias("entity_url")).distinct()
            if entities is None else _wanted(spark, tables_dir, entities))
    return ent.entity_mentions_lookup(tables.mentions(spark, tables_dir), tables.media(spark, tables_dir),
                                      tables.entity_store(spark, tables_dir), keys)

