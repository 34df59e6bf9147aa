"""Publishing the star schema as one release: refreshed from deliveries, or accepted after checks.

Readers take all tables from one release (``sources.releases``).  A load that
fails a check is written but never published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.labels import DECLARED, declared_value, standardized
from starledger.operators.joins import broadcast_if_small
from starledger.plans import model, quality, warehouse
from starledger.schema import CUSTOMER_PROFILES, PRODUCT_CATALOG, TABLE_KEYS, TRANSACTION_FACTS
from starledger.sources import customer_json, delivery_csv
from starledger.sources.releases import Release, latest_release, read_release

STAR = {"transaction_facts": TRANSACTION_FACTS, "product_catalog": PRODUCT_CATALOG, "customer_profiles": CUSTOMER_PROFILES}
EXTRACT = "sales_extract"
WITHDRAWN = "withdrawn_files"


def _fingerprint(deliveries: DataFrame) -> str:
    """A text that differs when any delivered row does, in whatever order the rows are stored."""
    hashes = [F.xxhash64(F.lit(seed), *deliveries.columns).cast("decimal(38,0)") for seed in (0, 1)]
    row = deliveries.agg(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).first()
    return ":".join(map(str, row))


def refresh_warehouse(
    spark: SparkSession,
    root: str,
    star: dict[str, DataFrame],
    transaction_lines: DataFrame,
    product_lines: DataFrame,
    customer_files: DataFrame,
) -> DataFrame:
    """Apply new deliveries to the star schema under ``root`` and publish it with its wide sales table.

    ``star`` holds the tables to start from, by name, until there is a release;
    from then on the deliveries are applied to that.  The release also keeps all
    delivered lines, the rejected ones with their reasons in the folder
    ``valid=false``, and the rejected customer elements.  Nothing is published when a
    merged table repeats a key.  Deliveries that the current release was made
    from change nothing, and files that ``withdraw_deliveries`` took back are not loaded again.  Returns the published wide table, which has one row
    for each transaction.
    """
    mark = "|".join(map(_fingerprint, (transaction_lines, product_lines, customer_files)))
    current = latest_release(spark, root)
    if current is None or current["mark"] != mark:
        if current:
            star = star | read_release(spark, root, {name: STAR[name] for name in STAR if name in current["folders"]})
            transaction_lines = without_files(transaction_lines, "file_name", withdrawn_files(transaction_lines, _withdrawn_before(spark, root)))
        _write_release(Release(spark, root), star, transaction_lines, product_lines, customer_files).publish(mark)
    wide = model.sales_enriched(*star.values())
    return read_release(spark, root, {EXTRACT: wide.schema})[EXTRACT]


def _write_release(
    release: Release, star: dict[str, DataFrame], transaction_lines: DataFrame, product_lines: DataFrame, customer_files: DataFrame
) -> Release:
    facts, products, customers = (star[name] for name in STAR)
    # Lines are parsed once: what is stored serves the merge and the quarantine.
    checked = {}
    for name, lines, rules in (
        ("transaction_lines", transaction_lines, delivery_csv.TRANSACTION_FIELDS),
        ("product_lines", product_lines, delivery_csv.PRODUCT_FIELDS),
    ):
        checked[name] = release.write(name, delivery_csv.check_lines(lines, rules), "valid").where("valid")
    release.write("customer_elements_rejected", customer_json.rejected_elements(customer_json.shred_customers(customer_files), customer_files))

    merged = {
        "transaction_facts": warehouse.merge_transaction_deliveries(facts, transaction_lines, checked=checked["transaction_lines"]),
        "product_catalog": warehouse.merge_checked_products(products, checked["product_lines"]),
        "customer_profiles": warehouse.upsert_customer_deliveries(customers, customer_files),
    }
    stored = {name: release.write(name, table) for name, table in merged.items()}
    quality.require_unique_keys(quality.duplicate_keys({name: (table, TABLE_KEYS[name]) for name, table in stored.items()}))
    wide = model.sales_enriched(warehouse.dealt_by_year(stored["transaction_facts"]), stored["product_catalog"], stored["customer_profiles"])
    release.write(EXTRACT, warehouse.extract_layout(wide), "SaleYear")
    return release


def _withdrawn_before(spark: SparkSession, root: str) -> DataFrame:
    """The files withdrawn by the current release under ``root`` and those before it."""
    current = latest_release(spark, root)
    if current is None or WITHDRAWN not in current["folders"]:
        return spark.createDataFrame([], delivery_csv.FINGERPRINTS)
    return read_release(spark, root, {WITHDRAWN: delivery_csv.FINGERPRINTS})[WITHDRAWN]


def withdrawn_files(lines: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` and every delivered file with the name or the line sequence of one of them."""
    sequence = ["__n", "__h0", "__h1"]
    delivered = delivery_csv.file_fingerprints(lines).select(*known.columns)
    named = delivered.join(known.select("file_name"), "file_name", "left_semi")
    sequences = named.unionByName(known).select(*sequence).distinct()
    return known.unionByName(delivered.join(sequences, sequence, "left_semi").select(*known.columns)).distinct()


def without_files(rows: DataFrame, column: str, files: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` names none of ``files``; rows that name no file stay."""
    gone = broadcast_if_small(files.select(F.col("file_name").alias("__gone")).distinct())
    return rows.join(gone, rows[column] == gone["__gone"], "left_anti")


def withdraw_deliveries(spark: SparkSession, root: str, facts: DataFrame, lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Publish the facts as they would be had the named files, and copies of them, never arrived.

    ``facts`` and ``lines`` hold all loaded versions and all delivered lines, so
    an id that a withdrawn file corrected gets its version before.  The release
    also lists the withdrawn files, with their line sequences: neither this
    function nor ``refresh_warehouse`` loads them again, under whatever name.
    Withdrawing a file twice, or one that never arrived, changes nothing.
    """
    release = Release(spark, root)
    asked = spark.createDataFrame([(name, None, None, None) for name in names], delivery_csv.FINGERPRINTS)
    gone = release.write(WITHDRAWN, withdrawn_files(lines, _withdrawn_before(spark, root).unionByName(asked)))
    kept = without_files(lines, "file_name", gone)
    # The merge reads its lines several times, so they are parsed once and stored, as in a refresh.
    checked = release.write("transaction_lines", delivery_csv.check_lines(kept, delivery_csv.TRANSACTION_FIELDS), "valid").where("valid")
    left = warehouse.merge_transaction_deliveries(without_files(facts, "source_file", gone), kept, checked=checked)
    restored = release.write("transaction_facts", left)
    release.publish()
    return restored


def publish_accepted(
    spark: SparkSession,
    root: str,
    star: dict[str, DataFrame],
    expected: dict[str, int | str] | None = None,
    quarter_band: tuple[int, int] = quality.DEFAULT_QUARTER_BAND,
) -> DataFrame:
    """Publish the star tables under ``root`` if they pass every check; returns the checks.

    The checks run on what was written, so readers get exactly what passed.
    After a failure the release before stays the current one.
    """
    release = Release(spark, root)
    stored = [release.write(name, star[name]) for name in STAR]
    checks = quality.load_checks(*stored, expected, quarter_band)
    # One row for each check.
    results = checks.collect()
    if all(row["Result"] == "PASS" for row in results):
        release.publish()
    return spark.createDataFrame(results, checks.schema)


def standardize_labels(spark: SparkSession, root: str, facts: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Publish facts and customers with misspelt labels corrected, and a list of the labels left over.

    Returns the three stored tables: ``transaction_facts``, ``customer_profiles``
    and ``unknown_labels`` (column, value, rows), the non-NULL values that stand
    for no declared one.
    """
    release, tables = Release(spark, root), {"transaction_facts": facts, "customer_profiles": customers}

    def unknown(table: DataFrame, column: str) -> DataFrame:
        known: Column = declared_value(F.col("label"), DECLARED[column])
        counted = table.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("label_rows"))
        return counted.where(F.col("label").isNotNull() & known.isNull()).select(F.lit(column).alias("column_name"), "label", "label_rows")

    stored = {
        name: release.write(name, table.select(*[standardized(c) if c in DECLARED else c for c in table.columns]))
        for name, table in tables.items()
    }
    left = unknown(facts, "region").unionByName(unknown(facts, "sales_channel")).unionByName(unknown(customers, "customer_segment"))
    stored["unknown_labels"] = release.write("unknown_labels", left)
    release.publish()
    return stored
