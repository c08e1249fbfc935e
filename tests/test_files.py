"""Tests that CSV and JSON files give the same results as equivalent tables. All data is synthetic."""

import csv
import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, regexp_extract, url_decode

from breachlens.jobs.conversion import convert_archive, convert_exports
from breachlens.plans import catalog, enrichment, loads, portal
from breachlens.sources import csv_documents, inputs, landed_files
from breachlens.sources.csv_documents import CsvFiles, CsvTexts, parse_breach_loads
from breachlens.sources.dataset import Dataset
from tests.awkward_data import HEADERS
from tests.support import assert_rows_equal, create_df, read_rows, to_sorted_tuples


def land(landing_dir: Path, contents: dict[str, str]) -> str:
    """Write files to a landing directory, with modification times increasing in mapping order."""
    landing_dir.mkdir()
    for mtime, (name, text) in enumerate(contents.items(), start=1_700_000_000):
        (landing_dir / name).write_bytes(text.encode())
        os.utime(landing_dir / name, (mtime, mtime))
    return str(landing_dir)


def convert_with_file_names(documents, name_col):
    converted_df = portal.convert_disclosures(
        portal.parse_exports(documents).disclosures
    )
    names_df = documents.files.select("file_id", name_col.alias("name"))
    return converted_df.join(names_df, "file_id").select(
        "name", *portal.CONVERTED_COLUMNS
    )


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_converted_exports_match_between_files_and_table(
    spark, request, dataset, tmp_path
):
    dataset_dir = request.getfixturevalue(dataset)
    exports = read_rows(dataset_dir, "portal_files")
    contents = {
        f"[a b%] {export['file_id']}.csv": export["csv_text"] or ""
        for export in exports
    }
    path = land(tmp_path / "in", contents)
    file_id_col = regexp_extract(url_decode("file_name"), r"(\d+)\.csv", 1).cast(
        "bigint"
    )
    table_source = CsvTexts(Dataset(spark, dataset_dir).read("portal_files"))
    assert_rows_equal(
        convert_with_file_names(CsvFiles(spark, path), file_id_col),
        convert_with_file_names(table_source, col("file_id")),
    )


def test_preserves_record_order_when_file_spans_partitions(
    spark, as_if_large, tmp_path
):
    records = "".join(f"Alder,1/5/2024,Theft,{number}\n" for number in range(1, 3001))
    header = "Covered Entity,Date,Breach Type,Affected\n"
    path = land(tmp_path / "in", {"big.csv": header + records})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        disclosures_df, _ = portal.parse_exports(
            CsvFiles(spark, path, multi_line=False)
        )
        converted_df = portal.convert_disclosures(disclosures_df).select(
            "event_id", "records_affected"
        )
        assert_rows_equal(
            converted_df, [(f"alder-20240105-dup{n}", n) for n in range(1, 3001)]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_converted_exports_round_trip(spark, awkward, tmp_path):
    exports = CsvTexts(Dataset(spark, awkward).read("portal_files"))
    conversion = convert_exports(exports, str(tmp_path))
    written_rows = []
    for path in tmp_path.glob("breaches/file_id=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert tuple(header) == portal.CONVERTED_COLUMNS
        written_rows += [
            (path.parent.name.removeprefix("file_id="), *record) for record in records
        ]
    strings_df = conversion.rows.select(
        *(col(c).cast("string") for c in conversion.rows.columns)
    )
    assert_rows_equal(strings_df.fillna(""), written_rows)
    assert conversion.rows_written == len(written_rows) > 0

    lines = (line for path in tmp_path.glob("unusable/*.json") for line in path.open())
    error_reports = [json.loads(line) for line in lines]
    assert conversion.unusable_files == len(error_reports)
    reasons = [
        (report["missing_roles"], report.get("found_headers"))
        for report in error_reports
    ]
    assert ("date,affected", HEADERS[-1]) in reasons


def test_preserves_columns_after_blank_headers_and_quoted_carriage_returns(
    spark, tmp_path
):
    blank_columns = "," * 30_000
    header = f"Covered Entity,Date,Affected{blank_columns}State,Breach Type\r\n"
    text = f'{header}Alder,1/5/2024,7{blank_columns}CA,"Theft\r"\n'
    file_source = CsvFiles(spark, land(tmp_path / "in", {"wide.csv": text}))
    table_source = CsvTexts(
        create_df(spark, inputs.PORTAL_FILES, [{"file_id": 1, "csv_text": text}])
    )
    for exports in (file_source, table_source):
        disclosures_df, _ = portal.parse_exports(exports)
        assert_rows_equal(
            disclosures_df.select("location", "breach_type"), [("CA", "Theft\r")]
        )


def test_reads_long_multiline_records_without_truncation(spark, tmp_path):
    cells = {str(n): f'{n} é "a",\r\n' * (20_000 * n) for n in range(1, 8)}
    records = (
        '{},,,"{}"\n\n'.format(n, cell.replace('"', '""')) for n, cell in cells.items()
    )
    text = (
        "event_id,event_date,records_affected,description\n"
        + "".join(records)
        + "alone\r\n"
    )
    loads_df = parse_breach_loads(
        CsvFiles(spark, land(tmp_path / "in", {"long.csv": text}))
    )
    assert dict(loads_df.select("event_id", "description").collect()) == cells | {
        "alone": None
    }


def test_reports_empty_files(spark, tmp_path):
    path = land(tmp_path / "in", {"no bytes %é.csv": "", "blank.csv": "\n"})
    assert (
        convert_exports(CsvFiles(spark, path), str(tmp_path / "out")).unusable_files
        == 2
    )
    outcomes_df = catalog.flatten_feeds(landed_files.read_feeds(spark, path)).select(
        "outcome"
    )
    assert_rows_equal(outcomes_df, [("unreadable",)] * 2)


def test_file_ids_stay_unique_and_ordered_when_many_files_share_mtime(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(landed_files, "_IDS_PER_MILLISECOND", 10)
    names = [*(f"b{n:02}" for n in range(25)), "a"]
    path = land(tmp_path / "in", dict.fromkeys(names, "x"))
    for name in names:
        os.utime(f"{path}/{name}", ns=(0, 10**18 + 10**6 * (name == "a")))
    files_by_id = dict(
        to_sorted_tuples(landed_files.list_files(spark, path).drop("landed_at"))
    )
    assert [name.rpartition("/")[2] for name in files_by_id.values()] == names


def test_converted_archive_round_trips_as_breach_load(spark, awkward, tmp_path):
    conversion = convert_archive(
        Dataset(spark, awkward).read("portal_archive"), str(tmp_path)
    )
    reloaded_df = loads.get_accepted_rows(
        parse_breach_loads(CsvFiles(spark, str(tmp_path / "breaches")))
    )
    assert_rows_equal(
        reloaded_df.select(*portal.CONVERTED_COLUMNS), conversion.rows.drop("row_no")
    )


def test_resolves_load_columns_by_name_per_file(spark, tmp_path):
    contents = {
        "z.csv": 'records_affected,note,event_date,event_id\n1,x,1/5/2024,a\n2,y,,"b,\n""c"""\n',
        "a.csv": "\ufeffevent_id,industry,event_date,records_affected\r\n\r\na, NA ,soon\r\n",
        "header.csv": "event_id,event_date,records_affected",
        "empty.csv": "",
    }
    loads_df = parse_breach_loads(CsvFiles(spark, land(tmp_path / "in", contents)))
    assert loads_df.dtypes == list(inputs.BREACH_LOADS.items())
    sorted_rows = to_sorted_tuples(
        loads_df.select(*loads.LOAD_ORDER, "event_id", "industry", "records_affected")
    )
    expected = [("a", None, "1"), ('b,\n"c"', None, "2"), ("a", " NA ", None)]
    assert [row[2:] for row in sorted_rows] == expected


@pytest.mark.parametrize("first_ending", ["\n", "\r\n"])
def test_handles_mixed_line_endings_in_wide_file(spark, tmp_path, first_ending):
    lines = [
        "event_date,records_affected,event_id" + first_ending,
        ",,a\r\n\r\n",
        ",,b\n\n",
    ]
    lines += [',,"c\r\nd"\r\n', ",,e"]
    path = land(
        tmp_path / "in", {"wide.csv": "".join("x," * 40 + line for line in lines)}
    )
    ids_df = parse_breach_loads(CsvFiles(spark, path)).select("event_id")
    assert_rows_equal(ids_df, [("a",), ("b",), ("c\r\nd",), ("e",)])


def test_conversion_rejects_non_empty_output_directory(spark, small, tmp_path):
    (tmp_path / "earlier.csv").write_text("x")
    with pytest.raises(FileExistsError):
        convert_archive(Dataset(spark, small).read("portal_archive"), str(tmp_path))


def test_rejects_load_missing_required_column(spark, tmp_path):
    path = land(tmp_path / "in", {"short.csv": "event_id,event_date\na,2024-01-05\n"})
    with pytest.raises(ValueError, match="short.csv lacks records_affected"):
        parse_breach_loads(CsvFiles(spark, path))


def test_empty_directory_yields_empty_load(spark, tmp_path):
    assert parse_breach_loads(CsvFiles(spark, str(tmp_path))).isEmpty()


@pytest.mark.parametrize(
    "reader", [CsvFiles, landed_files.read_feeds, landed_files.read_responses]
)
def test_missing_input_raises_file_not_found(spark, tmp_path, reader):
    with pytest.raises(FileNotFoundError, match="absent"):
        reader(spark, str(tmp_path / "absent"))


def test_flattened_feeds_match_between_files_and_table(spark, awkward, tmp_path):
    table_df = Dataset(spark, awkward).read("kev_feeds").filter("body != ''")
    bodies = {
        f"feed {n}.json": body
        for n, body in to_sorted_tuples(table_df.select("feed_id", "body"))
    }
    path = land(tmp_path / "in", bodies)
    files_df = landed_files.read_feeds(spark, path, "https://feed.example")
    columns = ["outcome", "entry_no", *catalog.ENTRY_FIELDS.values()]
    assert_rows_equal(
        files_df.select("source_url").distinct(), [("https://feed.example",)]
    )
    assert_rows_equal(
        *(catalog.flatten_feeds(df).select(*columns) for df in (files_df, table_df))
    )


def test_responses_match_between_json_lines_and_table(spark, awkward, tmp_path):
    rows = read_rows(awkward, "nvd_responses")
    lines = [
        json.dumps(row | {"fetched_at": row["fetched_at"].isoformat()}) for row in rows
    ]
    path = land(
        tmp_path / "in", {"night.jsonl": "\n".join([*lines, '{"response_id": 1, "cve'])}
    )
    table_df = Dataset(spark, awkward).read("nvd_responses")
    sources = landed_files.read_responses(spark, path), table_df
    assert_rows_equal(*map(enrichment.read_responses, sources))


def test_writes_one_file_per_document_byte_identical_to_spark_output(spark, tmp_path):
    cells = [None, "", " a ", 'b,"c"', "d\r\ne\n", "\r", "#é\\", "\t"]
    records = [
        (n, first, last) for n in (-1, 2**62, None) for first in cells for last in cells
    ]
    df = create_df(spark, {"n": "bigint", "first": "string", "last": "string"}, records)
    df = df.repartition(2, "n").sortWithinPartitions(*df.columns)
    actual_dir = tmp_path / "out %20" / "own"
    expected_dir = tmp_path / "by-spark"
    csv_documents.write_csv_documents(df, str(actual_dir), "n")
    csv_documents.write_csv(df, str(expected_dir), "n")
    actual, expected = (
        sorted((file.parent.name, file.read_bytes()) for file in files)
        for files in (actual_dir.glob("*/*"), expected_dir.glob("*/*.csv"))
    )
    assert actual == expected and len(actual) == 3
    assert list(actual_dir.parent.iterdir()) == [actual_dir]


def test_writes_documents_atomically(spark, tmp_path):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id div 10000 AS n", "if(id = 29999, raise_error('stop'), id) AS cell"
    )
    with pytest.raises(Exception, match="stop"):
        csv_documents.write_csv_documents(df, str(tmp_path / "documents"), "n")
    assert not (tmp_path / "documents").exists()
