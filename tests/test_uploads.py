"""Upload validation and parsing match a character-by-character reference parser."""

from collections import Counter, defaultdict

from cleanmart.plans.quality.crosschecks import upload_reconciliation
from cleanmart.plans.warehouse.uploads import scan_source_files, validate_source_files
from cleanmart.sources.inputs import ALL_SOURCE_COLUMNS, SOURCE_COLUMNS
from cleanmart.sources.store import Warehouse
from cleanmart.streaming.file_landing import stream_land_source_files
from tests.brute_force import validate_upload
from tests.made_up import ALT_DATE_FORMAT_ENTRY, TINY_TABLES
from tests.support import to_multiset, read_input_rows, stated, write_inputs


def judged_files(input_dir):
    for file_id, source, _, content in read_input_rows(input_dir, "source_files"):
        yield file_id, source, *validate_upload(source, content)


def expected_landing_totals(input_dir):
    contents_by_source = defaultdict(list)
    for _, source, _, content in read_input_rows(input_dir, "source_files"):
        contents_by_source[source].append(content)
    for source, contents in contents_by_source.items():
        distinct_uploads = [
            validate_upload(source, content)[1] for content in set(contents)
        ]
        landed_row_counts = [
            len(records) - 1 for records in distinct_uploads if records
        ]
        duplicate_count = len(contents) - len(distinct_uploads)
        rejected_count = len(distinct_uploads) - len(landed_row_counts)
        yield source, len(contents), duplicate_count, len(
            landed_row_counts
        ), rejected_count, sum(landed_row_counts)


def test_file_validation_matches_reference_parser(setting):
    spark, input_dir = setting
    expected = [
        (
            (
                file_id,
                source,
                status,
                len(records) - 1,
                tuple(records[0]) == SOURCE_COLUMNS[source],
            )
            if records
            else (file_id, source, status, None, None)
        )
        for file_id, source, status, records in judged_files(input_dir)
    ]
    assert to_multiset(validate_source_files(spark, input_dir)) == to_multiset(expected)


def test_valid_files_are_parsed_and_invalid_files_quarantined(setting, tmp_path):
    spark, input_dir = setting
    files = list(judged_files(input_dir))
    expected = [
        (
            file_id,
            source,
            *map(dict(zip(SOURCE_COLUMNS[source], record)).get, ALL_SOURCE_COLUMNS),
        )
        for file_id, source, _, records in files
        for record in records[1:]
    ]
    assert to_multiset(
        scan_source_files(spark, input_dir, str(tmp_path))
    ) == to_multiset(expected)
    quarantined_df = Warehouse(spark, str(tmp_path)).read("quarantine", "source_files")
    assert to_multiset(quarantined_df.select("file_id", "status")) == to_multiset(
        (file_id, status) for file_id, _, status, _ in files if status != "ok"
    )


def test_streamed_files_are_ingested_exactly_once(setting):
    spark, input_dir = setting
    assert to_multiset(stream_land_source_files(spark, input_dir)) == to_multiset(
        expected_landing_totals(input_dir)
    )


def test_long_files_and_fields_are_not_truncated(spark, tmp_path):
    long_file = "a,b,c\r\n" + 'x,"y\n",z\r\n' * 200_000
    long_field = 'a,b,c\nx,y,"' + 'q""' * 300_000
    contents = [long_file, long_file + "cut,short", long_field + '"', long_field]
    files = [
        (file_id, "projects", "big.csv", content)
        for file_id, content in enumerate(contents)
    ]
    validated_df = validate_source_files(
        spark, write_inputs(tmp_path, source_files=files)
    )
    assert to_multiset(validated_df.select("file_id", "record_count")) == to_multiset(
        enumerate([200_000, None, 1, None])
    )


def test_uploads_are_reconciled_against_fact_table(spark, tmp_path):
    csv_lines = [
        "employee_id,project_id,date,hours",
        "W1,K1,2023-02-03,8.0",
        "W1,K1,3/2/2023,8",
        "W2,K1,2023-02-04,20",
        "W3,K4,2023-02-04,1.25",
        "W9,K1,2023-02-04,5",
    ]
    contents = [
        "\n".join(csv_lines),
        "broken",
        csv_lines[0],
        f"{csv_lines[0]}\nW1,K1,3/2/2023,10",
    ]
    files = [
        (file_id, "timesheets", "up.csv", content)
        for file_id, content in enumerate(contents)
    ]
    tables = TINY_TABLES | {
        "timesheets": [*TINY_TABLES["timesheets"], ALT_DATE_FORMAT_ENTRY],
        "source_files": files,
    }
    assert to_multiset(
        upload_reconciliation(spark, write_inputs(tmp_path, **tables))
    ) == to_multiset(
        [
            (0, "ok", 1, 1, 1, 1.25),
            (1, "malformed", 0, 0, 0, 0),
            (2, "ok", 0, 0, 0, 0),
            (3, "ok", 0, 1, 0, 0),
        ]
    )


def test_reconciliation_handles_edge_case_uploads(spark, odd_inputs, tmp_path):
    hours_by_key = defaultdict(set)
    for _, *key, hours in stated(odd_inputs, "int_timesheets_validated"):
        hours_by_key[*key].add(hours)
    dimensions = {
        name: read_input_rows(odd_inputs, name) for name in ("employees", "projects")
    }
    # Convert each record to an update with its file_id as update_id, so the reference SQL can validate it.
    synthetic_updates = [
        (file_id, *record, 0, 0)
        for file_id, source, _, records in judged_files(odd_inputs)
        if source == "timesheets"
        for record in records[1:]
    ]
    input_dir = write_inputs(
        tmp_path, **dimensions, timesheet_updates=synthetic_updates
    )

    totals_by_file = defaultdict(Counter)
    for file_id, *key, hours, status in set(
        stated(input_dir, "stream_validate_updates")
    ):
        if status == "accepted" and hours_by_key[*key]:
            totals_by_file[file_id][
                "matching" if hours in hours_by_key[*key] else "differing"
            ] += 1
        elif status == "accepted":
            totals_by_file[file_id].update(missing=1, missing_hours=hours)

    result_df = upload_reconciliation(spark, odd_inputs)
    assert totals_by_file
    expected = [
        (
            file_id,
            status,
            *(totals_by_file[file_id][column] for column in result_df.columns[2:]),
        )
        for file_id, source, status, _ in judged_files(odd_inputs)
        if source == "timesheets"
    ]
    assert to_multiset(result_df) == to_multiset(expected)
