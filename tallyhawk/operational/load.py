"""Load raw source lines into the operational model: five lookup tables and a ledger.

This load is more lenient than warehouse staging because it fills blank fields with defaults.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions import is_true
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.functions.identity import row_hash
from tallyhawk.functions.money import coalesce_zero
from tallyhawk.functions.text import (
    clean,
    is_amount,
    is_number,
    read_amount,
    read_day,
    read_number,
    read_time,
)
from tallyhawk.ingest.bronze import STORED_FIELDS
from tallyhawk.operational import lookups
from tallyhawk.operators.keyed import (
    most_frequent,
    repeat_rows,
    null_safe_join_condition,
    with_surrogate_keys,
)
from tallyhawk.operators.lookups import as_ledger_lookup
from tallyhawk.operators.ordering import with_row_numbers
from tallyhawk.operators.parsing import add_codegen_barrier
from tallyhawk.session import run_concurrently
from tallyhawk.sources import files
from tallyhawk.sources.frames import union_all
from tallyhawk.sources.schemas import INPUT_SCHEMAS, LEDGER_FIELDS
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import (
    as_parquet,
    checkpoint_with_metrics,
    get_checkpoint_dir,
)
from tallyhawk.warehouse.staging import is_valid_entry

# Default values for blank fields.
BLANK_DEFAULTS = {
    "gross_amount": "0",
    "disallowed_amount": "0",
    "net_amount": "0",
    "instalment": "0",
    "period_month": "1",
    "period_year": "2023",
    "term": "57",
}

_AMOUNT_TYPE = "decimal(12,2)"

LEDGER_SCHEMA = f"""
    entry_id bigint, entry_hash string, document_id bigint, spender_id bigint, payee_id bigint,
    category_code bigint, spec_id bigint, party string, state_code string, term bigint, invoice_number string,
    invoice_type bigint, issued_at timestamp_ntz, gross_amount {_AMOUNT_TYPE}, disallowed_amount {_AMOUNT_TYPE},
    net_amount {_AMOUNT_TYPE}, period_month int, period_year int, instalment bigint, passenger string,
    flight_leg string, batch_number bigint, reimbursement_number string, refunded_on date,
    refund_amount {_AMOUNT_TYPE}, document_url string, ingested_at timestamp_ntz, file_year int"""
MANDATES_SCHEMA = """
    mandate_id bigint, spender_id bigint, party string, state_code string, term bigint,
    term_start_year bigint, created_at timestamp_ntz"""
CATEGORIES_SCHEMA = "category_code bigint, category_name string"
SPECIFICATIONS_SCHEMA = (
    "spec_id bigint, category_code bigint, spec_code bigint, spec_name string"
)

# Lines have no primary key, so they are matched across file versions on these columns. The party is
# excluded because the source rewrites it on all historical lines when a member changes party.
LINE_MATCH_KEY = (
    *(
        "file_year",
        "spender_id",
        "payee_id",
        "spec_id",
        "state_code",
        "term",
        "document_id",
        "issued_at",
    ),
    *(
        "gross_amount",
        "disallowed_amount",
        "net_amount",
        "period_year",
        "period_month",
        "instalment",
    ),
)

_ROWS_PER_TASK = 250_000

# Source fields used to build the lookup tables.
_LOOKUP_FIELDS = (
    (
        "spender_id",
        "spender_name",
        *lookups.SPENDER_IDENTIFIERS,
        "party",
        "state_code",
        "term",
        "term_start_year",
    ),
    ("category_code", "category_name", "spec_code", "spec_name"),
    lookups.PAYEE_KEY,
)


class OperationalModel:
    """The six operational tables, plus quarantined lines and lines withdrawn by a later file version.

    Also implements the catalog interface, so it can be used as the source of a lake load.
    """

    def __init__(self, store: Store):
        self.spenders = store.table("spenders", INPUT_SCHEMAS["spenders"])
        self.categories = store.table("categories", CATEGORIES_SCHEMA)
        self.mandates = store.log("mandates", MANDATES_SCHEMA)
        self.specifications = store.log("specifications", SPECIFICATIONS_SCHEMA)
        self.payees = store.log("payees", INPUT_SCHEMAS["payees"])
        self.ledger = store.table("ledger", LEDGER_SCHEMA, ["file_year"])
        self.withdrawn = store.log(
            "withdrawn", f"{LEDGER_SCHEMA}, withdrawn_at timestamp_ntz"
        )
        self.set_aside = store.table("set_aside", partition_by=["file_year"])

    def read(self, name: str) -> DataFrame:
        tables = {
            "expense_entries": self.ledger,
            "spenders": self.spenders,
            "payees": self.payees,
            "category_rules": self.categories,
        }
        return tables[name].read()

    def resolved_ledger(self) -> DataFrame:
        """Return the ledger joined to its payee and specification lookups."""
        payees = as_ledger_lookup(
            self.payees.read().select("payee_id", *lookups.PAYEE_KEY)
        )
        specifications = as_ledger_lookup(
            self.specifications.read().drop("category_code")
        )
        return (
            self.ledger.read().join(payees, "payee_id").join(specifications, "spec_id")
        )


@dataclass(frozen=True)
class LoadResult:
    rows_added: int
    rows_set_aside: int
    rows_withdrawn: int = 0


def load_lines(model: OperationalModel, lines: DataFrame, now: datetime) -> LoadResult:
    """Load lines from any number of files, as if each file were applied in ascending year order.

    Each file replaces the stored lines for its year. Lookups are written before the ledger, so foreign
    keys always resolve and the load can be retried after a failure at any point. Invalid lines are
    quarantined with their raw values. The input is scanned twice: once for all lookups and once for the ledger.
    """
    hashed = add_codegen_barrier(lines).withColumn(
        "entry_hash", row_hash(LEDGER_FIELDS)
    )
    defaults = {
        name: F.expr(f"if(trim({name}) > '', {name}, '{value}')")
        for name, value in BLANK_DEFAULTS.items()
    }
    filled = hashed.withColumn(
        "published", F.struct("entry_hash", "file_year", *STORED_FIELDS)
    ).withColumns(defaults)
    is_valid = is_true(is_valid_entry() & is_number("term") & is_amount("gross_amount"))
    years, invalid_lines, (spenders, categories, payees) = _profile_lines(
        filled, is_valid
    )
    quarantined_count, *_ = run_concurrently(
        lines.sparkSession,
        lambda: model.set_aside.replace_partitions(
            invalid_lines, [f"file_year={year}" for year in years]
        ).rows,
        lambda: lookups.upsert_spenders(model.spenders, spenders, now),
        lambda: lookups.upsert_categories(model.categories, categories),
        lambda: lookups.insert_new_mandates(model.mandates, spenders, now),
        lambda: lookups.insert_new_specifications(model.specifications, categories),
        lambda: lookups.insert_new_payees(model.payees, payees, now),
    )
    added_count, withdrawn_count = _store_entries(
        model, _cast_lines(filled.filter(is_valid)), years, now
    )
    return LoadResult(added_count, quarantined_count, withdrawn_count)


def summarise_load_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarise the lines kept, withdrawn and added by a load, per file year and spender."""
    group_keys = ["file_year", "spender_id"]
    old = before.select(
        "entry_id", *group_keys, F.col("net_amount").alias("net_before")
    )
    new = after.select(
        "entry_id", *group_keys, F.col("net_amount").alias("net_after"), "party"
    )
    in_old = F.isnotnull("net_before")
    in_new = F.isnotnull("net_after")
    change_conditions = {
        "rows_kept": in_old & in_new,
        "rows_withdrawn": ~in_new,
        "rows_added": ~in_old,
    }
    amount_columns = ("net_before", "net_after")
    party_totals = (
        old.join(new, ["entry_id", *group_keys], "full")
        .groupBy(*group_keys, "party")
        .agg(
            F.count("*").alias("lines"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            ),
            *(F.sum(name).alias(name) for name in amount_columns),
        )
    )
    return party_totals.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in change_conditions),
        *(coalesce_zero(F.sum(name)).alias(name) for name in amount_columns),
        most_frequent("party", "lines").alias("party_after"),
    )


def _profile_lines(
    lines: DataFrame, is_valid: Column
) -> tuple[list[int], DataFrame, list[DataFrame]]:
    """Return the file years, the invalid lines and the distinct lookup values of valid lines in a single pass."""
    grouping_sets = [["file_year", "unloadable", *fields] for fields in _LOOKUP_FIELDS]
    columns = dict.fromkeys(name for keys in grouping_sets for name in keys)
    set_index = F.coalesce(
        *(
            F.when(F.grouping(keys[-1]) == 0, index)
            for index, keys in enumerate(grouping_sets)
        )
    )
    flagged = lines.withColumn("unloadable", F.when(~is_valid, F.col("published")))
    grouped, metrics = checkpoint_with_metrics(
        flagged.groupingSets(grouping_sets, *columns).agg(
            set_index.alias("subject"), F.count("*").alias("copies")
        ),
        years=F.collect_set("file_year"),
    )
    invalid_lines = grouped.filter("subject = 0 AND unloadable IS NOT NULL").select(
        "unloadable.*", "copies"
    )
    lookup_inputs = [
        grouped.filter(f"subject = {index} AND unloadable IS NULL")
        for index in range(len(grouping_sets))
    ]
    return metrics["years"], repeat_rows(invalid_lines, "copies"), lookup_inputs


def _cast_lines(lines: DataFrame) -> DataFrame:
    integer_columns = (
        "document_id",
        "spender_id",
        "term",
        "invoice_type",
        "instalment",
        "batch_number",
    )
    amount_columns = (
        "gross_amount",
        "disallowed_amount",
        "net_amount",
        "refund_amount",
    )
    text_columns = (
        "party",
        "state_code",
        "invoice_number",
        "passenger",
        "flight_leg",
        "reimbursement_number",
        "document_url",
    )
    return lines.select(
        "entry_hash",
        "file_year",
        *lookups.payee_key(),
        *lookups.specification_key(),
        *(read_number(name).alias(name) for name in integer_columns),
        *(read_amount(name, _AMOUNT_TYPE).alias(name) for name in amount_columns),
        *(clean(name).alias(name) for name in text_columns),
        *(
            F.col(name).try_cast("int").alias(name)
            for name in ("period_month", "period_year")
        ),
        read_time("issued_at").alias("issued_at"),
        read_day("refunded_at").alias("refunded_on"),
    )


def _store_entries(
    model: OperationalModel, entries: DataFrame, years: list[int], now: datetime
) -> tuple[int, int]:
    """Overwrite the ledger partitions for ``years`` with ``entries`` and return the added and withdrawn counts."""
    existing = model.ledger.read_for_update()
    replaced_partitions = model.ledger.partitions(file_year=years)
    used_ids = existing.select("entry_id").union(
        model.withdrawn.read().select("entry_id")
    )
    entries = _join_lookup_id(
        entries, model.payees.read(), lookups.PAYEE_KEY, "payee_id"
    )
    entries = _join_lookup_id(
        entries, model.specifications.read(), lookups.SPECIFICATION_KEY, "spec_id"
    )
    entries = entries.drop(*lookups.PAYEE_KEY, "spec_code", "spec_name").withColumn(
        "ingested_at", timestamp_literal(now)
    )
    entries = with_surrogate_keys(entries, used_ids, "entry_id")
    if not replaced_partitions:
        return model.ledger.rewrite(entries, replaced_partitions), 0

    spark = entries.sparkSession
    with files.scratch_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        old = existing.filter(F.col("file_year").isin(years)).withColumn(
            "is_new", F.lit(False)
        )
        new = as_parquet(entries, temp_dir).withColumn("is_new", F.lit(True))
        merged = as_parquet(
            union_all(
                map(_merge_line_versions, _number_duplicates(old.unionByName(new)))
            ),
            temp_dir,
        )
        counts = dict(merged.groupBy("fate").count().collect())
        withdrawn = (
            merged.filter("fate = 'withdrawn'")
            .drop("fate")
            .withColumn("withdrawn_at", timestamp_literal(now))
        )
        model.withdrawn.append(
            withdrawn.join(model.withdrawn.read(), "entry_id", "left_anti")
        )
        model.ledger.rewrite(
            merged.filter("fate <> 'withdrawn'").drop("fate"), replaced_partitions
        )
    return counts.get("added", 0), counts.get("withdrawn", 0)


def _number_duplicates(line_versions: DataFrame) -> Iterator[DataFrame]:
    """Number duplicate lines in content hash order, so each line of an unchanged file matches itself.

    A single shuffle co-locates both versions of a line and is reused by the merge. Skewed keys with too
    many duplicates for one task are yielded as a second DataFrame, numbered across multiple partitions.
    """
    hashed = line_versions.withColumn("line_hash", F.xxhash64(*LINE_MATCH_KEY))
    partition_keys = ["line_hash", *LINE_MATCH_KEY, "is_new"]
    sort_keys = ["entry_hash", "entry_id"]
    skewed_keys = (
        hashed.groupBy("line_hash")
        .count()
        .filter(F.col("count") > _ROWS_PER_TASK)
        .collect()
    )
    is_skewed = F.col("line_hash").isin([row.line_hash for row in skewed_keys])
    num_partitions = max(
        hashed.sparkSession.sparkContext.defaultParallelism,
        hashed.count() // _ROWS_PER_TASK,
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    )
    yield hashed.filter(~is_skewed).repartition(num_partitions, "line_hash").withColumn(
        "copy", row_number
    )
    if skewed_keys:
        yield with_row_numbers(
            hashed.filter(is_skewed), sort_keys, "copy", by=partition_keys
        )


def _merge_line_versions(numbered: DataFrame) -> DataFrame:
    """Merge the old and new versions of each numbered line into one row, with the change type in ``fate``.

    Matched rows take the new values but keep their original ``entry_id`` and ``ingested_at``.
    """
    window = Window.partitionBy("line_hash", *LINE_MATCH_KEY, "copy").orderBy("is_new")
    is_matched = F.coalesce(
        F.lag("is_new").over(window), F.lead("is_new").over(window)
    ).isNotNull()
    change_type = (
        F.when(is_matched, "kept").when(F.col("is_new"), "added").otherwise("withdrawn")
    )
    preserved_columns = {
        name: F.coalesce(F.lag(name).over(window), name)
        for name in ("entry_id", "ingested_at")
    }
    classified = numbered.withColumns({"fate": change_type, **preserved_columns})
    return classified.filter("is_new OR fate = 'withdrawn'").drop(
        "line_hash", "is_new", "copy"
    )


def _join_lookup_id(
    entries: DataFrame, lookup: DataFrame, natural_key: tuple[str, ...], id_column: str
) -> DataFrame:
    lookup = as_ledger_lookup(lookup.select(id_column, *natural_key))
    return entries.join(
        lookup, null_safe_join_condition(entries, lookup, natural_key)
    ).select(entries["*"], id_column)
