"""Parse recorded member service responses into a flat table of history events with string fields."""

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.functions.text import read_number
from tallyhawk.operators.keyed import latest_per_key
from tallyhawk.operators.parsing import add_codegen_barrier
from tallyhawk.sources.tables import Store, Table
from tallyhawk.sources.workspace import checkpoint_with_metrics

# Maps event fields in the service's JSON to output column names.
EVENT_FIELDS = {
    "id": "member_id",
    "name": "spender_name",
    "ballot_name": "ballot_name",
    "party": "party",
    "state_code": "state_code",
    "term": "term",
    "event_at": "event_at",
    "standing": "standing",
    "seat_type": "seat_type",
    "note": "note",
}

HISTORY_SCHEMA = ", ".join(
    [
        "registry_id bigint, event_position int, origin string",
        *(f"{name} string" for name in EVENT_FIELDS.values()),
        "extracted_at timestamp_ntz",
    ]
)

_EVENT_SCHEMA = "struct<" + ", ".join(f"{name}: string" for name in EVENT_FIELDS) + ">"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?[0-9]++[.eE])"
_NUMBER_PREFIX_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])"


@dataclass(frozen=True)
class ExtractionResult:
    """Metrics and events from a history refresh, and whether it overwrote the stored snapshot."""

    wanted: int
    failed: int
    cached: int
    within_budget: bool
    is_stored: bool
    events_stored: int
    events: DataFrame = field(repr=False)


def history_table(store: Store) -> Table:
    return store.table("history", HISTORY_SCHEMA)


def get_registry_ids(ledger_df: DataFrame) -> DataFrame:
    """Return the distinct, parseable registry IDs in the ledger."""
    raw_ids_df = ledger_df.select("registry_id").distinct()
    return (
        raw_ids_df.select(read_number("registry_id").alias("registry_id"))
        .dropna()
        .distinct()
    )


def get_latest_histories(responses_df: DataFrame) -> DataFrame:
    """Return the latest valid response per registry ID as ``registry_id``, ``run_at`` and an ``events`` array.

    A response is valid if its status is 200 and its entire body is a JSON object whose ``data`` is an
    array of objects.
    """
    valid_df = add_codegen_barrier(responses_df.filter("http_status = 200")).select(
        read_number("registry_id").alias("registry_id"),
        "response_id",
        "run_at",
        F.explode(_parse_response_data(F.col("body"))).alias("events"),
    )
    return latest_per_key(
        valid_df.filter("registry_id IS NOT NULL"), ["registry_id"], ["response_id"]
    ).drop("response_id")


def flatten_histories(histories_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode histories into one row per event, with its string fields and zero-based array position."""
    events_df = histories_df.selectExpr(
        "registry_id",
        *passthrough_cols,
        "posexplode(events) AS (event_position, event)",
    )
    field_exprs = (f"event.{name} AS {column}" for name, column in EVENT_FIELDS.items())
    return events_df.selectExpr(
        "registry_id", "event_position", *passthrough_cols, *field_exprs
    )


def ingest_histories(
    store: Store,
    ledger_df: DataFrame,
    responses_df: DataFrame,
    failure_budget: Decimal,
    use_cache: bool = False,
    enforce_budget: bool = True,
) -> ExtractionResult:
    """Overwrite the history snapshot with the histories of all members in the ledger.

    Uses responses from the latest extraction. With ``use_cache``, IDs that it failed to fetch fall back
    to earlier responses. If the fraction of IDs still missing a history exceeds ``failure_budget``,
    the previous snapshot is preserved, unless ``enforce_budget`` is False.
    """
    extracted_at = timestamp_literal(responses_df.agg(F.max("run_at")).first()[0])
    is_fresh = F.col("run_at") == extracted_at
    histories_df = get_latest_histories(
        responses_df if use_cache else responses_df.filter(is_fresh)
    )
    member_histories_df, metrics = checkpoint_with_metrics(
        get_registry_ids(ledger_df).join(histories_df, "registry_id", "left"),
        wanted=F.count("*"),
        failed=F.count_if(F.isnull("events")),
        cached=F.count_if(~is_fresh),
    )
    member_histories_df = member_histories_df.withColumn(
        "origin", F.when(is_fresh, "api").otherwise("cache")
    )
    events_df = flatten_histories(member_histories_df, "origin").withColumn(
        "extracted_at", extracted_at
    )
    within_budget = metrics["failed"] <= failure_budget * metrics["wanted"]
    if enforce_budget and not within_budget:
        return ExtractionResult(
            **metrics,
            within_budget=False,
            is_stored=False,
            events_stored=0,
            events=events_df,
        )
    table = history_table(store)
    row_count = table.replace(events_df)
    return ExtractionResult(
        **metrics,
        within_budget=within_budget,
        is_stored=True,
        events_stored=row_count,
        events=table.read(),
    )


def _parse_response_data(body: Column) -> Column:
    """Return an array containing the body's ``data``, or an empty array if the body is invalid.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body is
    paired with a sentinel object, which is only parsed as the second element if nothing trails the body.
    """
    wrapped_json = F.concat(
        F.lit("[["),
        _preserve_number_format(body),
        F.lit(', {"is_end_of_body": true}]]'),
    )
    pairs = F.from_json(
        wrapped_json,
        f"array<array<struct<data: array<{_EVENT_SCHEMA}>, is_end_of_body: boolean>>>",
        _STRICT_JSON_OPTIONS,
    )
    valid_pairs = F.filter(
        pairs,
        lambda pair: (F.size(pair) == 2)
        & F.get(pair, 1)["is_end_of_body"]
        & F.forall(F.get(pair, 0)["data"], lambda event: event.isNotNull()),
    )
    return F.transform(valid_pairs, lambda pair: pair[0]["data"])


def _preserve_number_format(body: Column) -> Column:
    """Quote the body's numeric literals if the parser would normalize any of them, e.g. ``1.50`` to ``1.5``."""
    quoted = F.regexp_replace(body, _NUMBER_PREFIX_PATTERN + _NUMBER_PATTERN, '$1"$2"')
    return F.when(body.rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(body)
