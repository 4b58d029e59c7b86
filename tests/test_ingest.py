import hashlib
import json
import zipfile
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from tallyhawk.errors import EmptyInputError, MissingInputError, ServiceUnavailableError
from tallyhawk.ingest.bronze import (
    STORED_FIELDS,
    bronze_table,
    load_years,
    profile_years,
)
from tallyhawk.ingest.history import (
    flatten_histories,
    history_table,
    ingest_histories,
    get_latest_histories,
)
from tallyhawk.ingest.member_service import (
    LiveService,
    fetch_histories,
    http_fetch,
    record_responses,
)
from tallyhawk.ingest.queries import bronze_backfill, history_fetch_runs
from tallyhawk.sources import large_csv
from tallyhawk.sources.ledger_files import read_csv_years, read_zip_years
from tallyhawk.sources.schemas import LEDGER_FIELDS
from tests.helpers import (
    assert_same_rows,
    get_data_file_mtimes,
    build_source_csv,
    sql_conf,
    values,
)
from tests.rows import LOADED_AT, NOW, event, line, response

MAX_FAILURE_RATE = Decimal(1)


def generate_malformed_lines() -> list[dict]:
    """Generate deliberately malformed ledger lines from characters that CSV parsers often mishandle."""
    rng = Random(5)
    tokens = [*"\"';\\#\n\r\t\0 aé会\N{BOM}", '""', '\\"', "\r\n", "NULL"]
    lines = [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(4)))
            for name in LEDGER_FIELDS
        }
        for _ in range(200)
    ]
    return [*lines, lines[0], {}, {"document_url": "x" * 200_000}]


def as_stored(source: dict) -> tuple:
    digest = hashlib.md5(
        "\x1f".join(source.get(name) or "<nulo>" for name in LEDGER_FIELDS).encode()
    ).hexdigest()
    return digest, *(source.get(name) or None for name in STORED_FIELDS)


def write_zip(path, content: bytes) -> None:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("z.csv", content)
        archive.writestr("a.txt", "a note")


@pytest.fixture(params=["whole", "split"])
def file_size(request, spark):
    """Run a test twice: with each CSV file read by a single task, and split into many small blocks."""
    is_split = request.param == "split"
    with sql_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "4096"} if is_split else {}
    ):
        yield


@pytest.mark.usefixtures("file_size")
@pytest.mark.parametrize(
    ("encoding", "line_end"),
    [("utf-8", "\n"), ("utf-8-sig", "\n"), ("utf-8-sig", "\r\n")],
)
def test_csv_load_preserves_raw_values(spark, store, tmp_path, encoding, line_end):
    lines = generate_malformed_lines()
    (tmp_path / "Ano-2023.csv").write_bytes(build_source_csv(lines, encoding, line_end))
    load_years(store, read_csv_years(spark, str(tmp_path), [2023]), [2023], NOW)
    bronze_df = bronze_table(store).read()
    assert_same_rows(
        bronze_df.select("entry_hash", *STORED_FIELDS).collect(), map(as_stored, lines)
    )
    assert values(
        bronze_df.select("file_year", "source_file", "loaded_at").distinct()
    ) == [(2023, "Ano-2023.csv", NOW)]
    assert "person_id" not in spark.read.parquet(bronze_table(store).path).columns


@pytest.mark.usefixtures("file_size")
def test_reads_year_from_directory_of_part_files(spark, tmp_path):
    folder = tmp_path / "Ano-2023.csv"
    folder.mkdir()
    for spender_id in (1, 2):
        (folder / f"{spender_id}.csv").write_bytes(
            build_source_csv([line(spender_id, vendor_name="a\n\nb")]) + b"\n"
        )
    lines_df = read_csv_years(spark, str(tmp_path), [2023])
    assert values(lines_df, "spender_id", "vendor_name") == [
        ("1", "a\n\nb"),
        ("2", "a\n\nb"),
    ]


@pytest.mark.usefixtures("file_size")
def test_reads_unescaped_quotes_and_mixed_case_header_at_any_file_size(spark, tmp_path):
    multi_split_value = "a\n\n" * 9000 + "z"
    csv_text_by_value = {
        'TV 32" LED': 'TV 32" LED',
        'two "" inches"': 'two "" inches"',
        ';\n";': '";\n"";"',
        "plain": "plain",
    }
    names = [
        *Random(1).choices(list(csv_text_by_value), k=400),
        multi_split_value,
        'TV 32" LED',
    ]
    csv_text_by_value[multi_split_value] = f'"{multi_split_value}"'
    rows = [
        f"{csv_text_by_value[name]};{index}" + ";" * 30
        for index, name in enumerate(names)
    ]
    content = "\n".join([";".join(LEDGER_FIELDS).title(), *rows]).encode()
    (tmp_path / "Ano-2023.csv").write_bytes(content)
    write_zip(tmp_path / "Ano-2023.csv.zip", content)
    for reader in (read_csv_years, read_zip_years):
        assert values(
            reader(spark, str(tmp_path), [2023]), "int(person_id)", "spender_name"
        ) == list(enumerate(names))


def test_unclosed_quote_fails_before_buffering_rest_of_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_csv, "_BLOCK_BYTES", 10_000)
    (tmp_path / "Ano-2023.csv").write_bytes(
        build_source_csv([]) + b'"open\n' + b"no quote here\n" * 5000 + b'"\n'
    )
    with sql_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        with pytest.raises(Exception, match="unclosed quote"):
            read_csv_years(spark, str(tmp_path), [2023]).count()


def test_archive_is_streamed_from_path_regardless_of_size(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    write_zip(folder / "Ano-2023.csv.zip", build_source_csv([line()]))
    with sql_conf(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        assert read_zip_years(spark, str(folder), [2023]).count() == 1


def test_reads_csv_with_multiline_disabled(spark, tmp_path):
    (tmp_path / "Ano-2023.csv").write_bytes(
        build_source_csv([line(1), line(2, vendor_name='a;"b"')])
    )
    lines_df = read_csv_years(spark, str(tmp_path), [2023], multiline=False)
    assert values(lines_df, "spender_name", "vendor_name") == [
        ("Member 1", "Pump Ltd"),
        ("Member 2", 'a;"b"'),
    ]


def test_zip_load_preserves_raw_values_across_multiple_archives(spark, store, tmp_path):
    lines = generate_malformed_lines()
    folder = tmp_path / "Ano-2023.csv.zip"
    folder.mkdir()
    for index, part in enumerate([lines[:50], lines[50:], []]):
        write_zip(folder / f"{index}.zip", build_source_csv(part))
    load_years(store, read_zip_years(spark, str(tmp_path), [2023]), [2023], NOW)
    assert_same_rows(
        bronze_table(store).read().select("entry_hash", *STORED_FIELDS).collect(),
        map(as_stored, lines),
    )


@pytest.mark.usefixtures("file_size")
def test_invalid_download_leaves_existing_partition_unchanged(spark, store, tmp_path):
    folder = str(tmp_path)
    valid_csv = build_source_csv([line()])

    def load(reader):
        load_years(store, reader(spark, folder, [2023]), [2023], NOW)

    for reader in (read_csv_years, read_zip_years):
        with pytest.raises(MissingInputError):
            load(reader)
    (tmp_path / "Ano-2023.csv").write_bytes(valid_csv)
    load(read_csv_years)
    mtimes_before = get_data_file_mtimes(store.root)
    bad_header_csv = valid_csv.replace(b"net_amount", b"amount")
    expected_errors = {
        build_source_csv([]): "no ledger lines",
        bad_header_csv: "header",
        valid_csv + b'"too";"few"\n': "MALFORMED",
        valid_csv[:-40]: "MALFORMED|unclosed quote",
    }
    for content, message in expected_errors.items():
        (tmp_path / "Ano-2023.csv").write_bytes(content)
        with pytest.raises(Exception, match=message):
            load(read_csv_years)
    write_zip(tmp_path / "Ano-2023.csv.zip", bad_header_csv)
    with pytest.raises(Exception, match="header differs"):
        load(read_zip_years)
    (tmp_path / "Ano-2023.csv.zip").write_bytes(b"not an archive")
    with pytest.raises(Exception, match="unreadable archive"):
        load(read_zip_years)
    assert get_data_file_mtimes(store.root) == mtimes_before


def test_reloading_year_overwrites_only_its_partition(store, inputs):
    lines_df = inputs(ledger_raw=[line(period="2023-03"), line(period="2024-03")]).read(
        "ledger_raw"
    )
    load_years(store, lines_df, [2023, 2024])
    mtimes_before = get_data_file_mtimes(f"{store.root}/bronze/file_year=2023")
    with pytest.raises(EmptyInputError, match="2025"):
        load_years(store, lines_df, [2024, 2025], NOW)
    assert values(bronze_table(store).read(), "file_year", "loaded_at") == [
        (2023, LOADED_AT),
        (2024, NOW),
    ]
    assert get_data_file_mtimes(f"{store.root}/bronze/file_year=2023") == mtimes_before


def test_backfill_is_idempotent_and_skips_missing_year(spark, store, inputs):
    folder = inputs(ledger_raw=[line(period="2023-03"), line(period="2025-03")]).folder
    first_run, second_run = (
        values(bronze_backfill(spark, folder, store.root)) for _ in range(2)
    )
    assert (
        first_run
        == second_run
        == [(2023, 1, 1, 100, NOW, NOW), (2025, 1, 1, 100, LOADED_AT, LOADED_AT)]
    )
    with pytest.raises(EmptyInputError, match="2024"):
        bronze_backfill(spark, folder, store.root, years=[2024])


def test_profile_is_exact_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("tallyhawk.ingest.bronze._PROFILED_LINES_PER_TASK", 2)
    lines = [
        (2023, "a", "1.50", LOADED_AT),
        (2023, "b", "-1", LOADED_AT),
        (2023, None, "4", LOADED_AT),
    ]
    lines += [
        (2024, "a", "n/a", NOW),
        (2025, None, None, None),
        (2023, "a", "1.50", NOW),
    ]
    schema = (
        "file_year int, entry_hash string, net_amount string, loaded_at timestamp_ntz"
    )
    assert values(profile_years(spark.createDataFrame(lines, schema))) == [
        (2023, 4, 2, "a", "b", 6, LOADED_AT, NOW),
        (2024, 1, 1, "a", "a", None, NOW, NOW),
        (2025, 1, 0, None, None, None, None, None),
    ]


def test_latest_histories_exclude_invalid_response_bodies(inputs):
    # Deliberately malformed response bodies.
    invalid = [
        '{"data": []} x',
        '{"data": []}]',
        '{"data": []}, {"data": []}',
        '[{"data": []}]',
        "{'data': []}",
        "null",
    ]
    invalid += [
        '{"data": [null]}',
        '{"data": [{}, 1]}',
        '{"data": {}}',
        '{"data": [{}], "links": [',
        "{}",
        "",
        None,
    ]
    invalid += [
        '{"data": [{"id": 007}]}',
        '{"data": [{"id": NaN}]}',
        '{"data": [{"id": 1.5, 2: 3}]}',
    ]
    valid = ['{"data": []}', ' {"x": {"data": 1}, "data": [{"room": {"floor": 3}}]}\n']
    catalog = inputs(
        history_responses=[
            response(index, body=body) for index, body in enumerate(valid + invalid)
        ]
    )
    assert values(
        get_latest_histories(catalog.read("history_responses")), "registry_id"
    ) == [1000, 1001]


def test_flatten_preserves_raw_text_and_number_formatting(inputs):
    body = r'{"data": [{"id": 1.50, "term": 5.7e1, "party": -0, "name": " é: 2.0, \"3\" ", "note": null}, {}]}'
    responses_df = inputs(history_responses=[response(body=body)]).read(
        "history_responses"
    )
    history_df = flatten_histories(get_latest_histories(responses_df))
    assert values(
        history_df,
        "event_position",
        "member_id",
        "term",
        "party",
        "spender_name",
        "note",
    ) == [
        (0, "1.50", "5.7e1", "-0", ' é: 2.0, "3" ', None),
        (1, None, None, None, None, None),
    ]


def test_cache_is_opt_in_and_failure_threshold_protects_snapshot(store, inputs):
    responses = [
        response(2, run_at=datetime(2026, 1, 1)),
        response(1),
        response(2, http_status=503),
        response(3, []),
    ]
    catalog = inputs(
        ledger_raw=[line(1), line(2), line(3), line(4, registry_id=" ")],
        history_responses=responses,
    )

    def ingest(use_cache):
        source_dfs = catalog.read("ledger_raw"), catalog.read("history_responses")
        result = ingest_histories(store, *source_dfs, Decimal("0.01"), use_cache)
        return (
            result.wanted,
            result.failed,
            result.cached,
            result.is_stored,
            result.events_stored,
        )

    assert ingest(use_cache=True) == (3, 0, 1, True, 2)
    assert ingest(use_cache=False) == (3, 1, 0, False, 0)
    assert values(history_table(store).read(), "registry_id", "origin") == [
        (1001, "api"),
        (1002, "cache"),
    ]


def test_service_requests_are_attempted_up_to_three_times(store, inputs):
    body, calls = json.dumps({"data": [event()]}), []

    def flaky_fetch(registry_id):
        calls.append(registry_id)
        if registry_id == 1003:
            raise TimeoutError
        return (
            (200, body)
            if registry_id == 1001 or calls.count(registry_id) > 1
            else (200, body[:9])
        )

    ledger_df = inputs(ledger_raw=[line(1), line(1), line(2), line(3)]).read(
        "ledger_raw"
    )
    responses_df = record_responses(
        store, ledger_df, flaky_fetch, NOW, pause_seconds=0, connections=2
    )
    assert values(responses_df.groupBy("registry_id").count()) == [
        ("1001", 1),
        ("1002", 2),
        ("1003", 3),
    ]
    result = ingest_histories(store, ledger_df, responses_df, MAX_FAILURE_RATE)
    assert (result.failed, values(result.events, "registry_id")) == (1, [1001, 1002])


def test_fetch_stops_early_when_service_is_unavailable(store, inputs):
    ledger_df = inputs(ledger_raw=[line(spender_id) for spender_id in range(30)]).read(
        "ledger_raw"
    )
    with pytest.raises(ServiceUnavailableError, match="503"):
        fetch_histories(
            store,
            ledger_df,
            LiveService(store, lambda _: (503, ""), NOW),
            MAX_FAILURE_RATE,
        )
    assert not get_data_file_mtimes(store.root)
    responses_df = record_responses(
        store,
        ledger_df,
        lambda _: (503, ""),
        NOW,
        pause_seconds=0,
        connections=1,
        give_up_after=2,
    )
    assert responses_df.count() == 2 * 3


def test_rejected_extractions_keep_last_good_snapshot(spark, inputs):
    success_at, partial_at, outage_at = (datetime(2026, 1, day) for day in (1, 2, 3))
    responses = [response(1, run_at=success_at), response(2, run_at=success_at)]
    responses += [
        response(1, [event()] * 3, run_at=partial_at),
        response(2, run_at=partial_at, body="{"),
    ]
    responses += [
        response(1, run_at=outage_at, http_status=None),
        response(1, [], run_at=outage_at),
        response(2, run_at=outage_at),
    ]
    catalog = inputs(
        ledger_raw=[line(1), line(2), line(3, registry_id=None)],
        history_responses=responses,
    )
    assert values(history_fetch_runs(spark, catalog.folder)) == [
        (success_at, False, "stored", 2, 2, 0, 0, 2),
        (success_at, True, "stored", 2, 2, 0, 0, 2),
        (partial_at, False, "over_budget", 2, 1, 0, 1, 2),
        (partial_at, True, "stored", 2, 1, 1, 0, 4),
        (outage_at, False, "service_down", 2, None, None, None, 2),
        (outage_at, True, "stored", 2, 2, 0, 0, 1),
    ]


def test_http_fetch_substitutes_registry_id_in_url(tmp_path):
    (tmp_path / "7.json").write_text('{"data": []}')
    assert http_fetch(tmp_path.as_uri() + "/{registry_id}.json")(7) == (
        200,
        '{"data": []}',
    )
