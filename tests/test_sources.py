"""Tests for reading and writing tables and CSV files. The malformed CSV lines are synthetic."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException

from bordereau.sources.csv_feed import accepted_records, open_lines, rejected_lines
from bordereau.sources.files import exists
from bordereau.sources.schemas import CSV_LINES
from bordereau.sources.tables import read_stored, read_table, replace_table
from bordereau.sources.workspace import scratch_path
from tests.books import CSV_HEADER, csv_line, policy, to_frame, write_rows
from tests.comparing import assert_same_rows
from tests.plans import settings

CODE_AMOUNT_SCHEMA = {"code": "string", "amount": "bigint"}


def test_read_table_selects_columns_by_name_and_casts_to_schema(spark, tmp_path):
    source_schema = {"amount": "string", "extra": "string", "code": "bigint"}
    path = write_rows(tmp_path / "pairs.parquet", [("5", "x", 7)], source_schema)
    assert_same_rows(read_table(spark, path, CODE_AMOUNT_SCHEMA).collect(), [("7", 5)])
    with pytest.raises(AnalysisException, match="absent"):
        read_table(spark, path, {"absent": "string"})


def test_read_csv_preserves_leading_zeros_and_validates_header(spark, tmp_path):
    (tmp_path / "good.csv").write_text("code,amount\n007,NULL\n,3\n")
    (tmp_path / "swapped.csv").write_text("amount,code\n1,2\n")
    rows = read_table(spark, f"{tmp_path}/good.csv", CODE_AMOUNT_SCHEMA).collect()
    assert_same_rows(rows, [("007", None), (None, 3)])
    with pytest.raises(Py4JJavaError, match="header"):
        read_table(spark, f"csv:{tmp_path}", CODE_AMOUNT_SCHEMA).collect()


@pytest.mark.parametrize("target", ["{folder}/pairs", "table:replaced_pairs"])
def test_replace_table_removes_stale_partitions(spark, tmp_path, target):
    target = target.format(folder=tmp_path)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        replace_table(
            to_frame(spark, [("old", 1)], CODE_AMOUNT_SCHEMA), target, ["code"]
        )
        stored_df = replace_table(
            to_frame(spark, [("007", 2)], CODE_AMOUNT_SCHEMA), target, ["code"]
        )
    assert_same_rows(stored_df.collect(), [("007", 2)])


@pytest.mark.parametrize("entry", ["notes.txt", "_spark_metadata", "month=1"])
def test_replace_table_does_not_overwrite_unexpected_files(spark, tmp_path, entry):
    (tmp_path / entry).touch()
    with pytest.raises(FileExistsError, match=entry):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / entry).exists()


def test_replace_table_detects_unexpected_file_among_many_part_files(spark, tmp_path):
    for part_number in range(500):
        (tmp_path / f"part-{part_number}").touch()
    (tmp_path / "thesis.txt").touch()
    with pytest.raises(FileExistsError, match="thesis"):
        replace_table(spark.range(1), str(tmp_path))


def test_read_stored_returns_empty_dataframe_for_missing_table(spark, tmp_path):
    df = read_stored(spark, f"{tmp_path}/later", CODE_AMOUNT_SCHEMA)
    assert (dict(df.dtypes), df.count()) == (CODE_AMOUNT_SCHEMA, 0)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=spark_context
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "job")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/bordereau/job-"
    )
    assert scratch_path(cluster_session, "job") != scratch_path(cluster_session, "job")


def test_open_lines_numbers_lines_across_file_splits(spark, tmp_path):
    long_file_lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    lines_by_file = {"a b+c.csv": long_file_lines, "d.csv": ["x", "y"]}
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        with open_lines(spark, str(tmp_path)) as lines_df:
            numbered_lines = lines_df.collect()
            temp_files = lines_df.inputFiles()
    assert temp_files and not any(exists(spark, path) for path in temp_files)
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(numbered_lines, expected)


def test_open_lines_rejects_duplicate_file_names(spark, tmp_path):
    for month in ("may", "june"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "feed.csv").write_text(CSV_HEADER)
    with pytest.raises(SparkRuntimeException, match="several files are named feed.csv"):
        with open_lines(spark, f"{tmp_path}/*") as lines_df:
            lines_df.collect()


def create_csv_lines_df(spark, lines):
    return to_frame(
        spark, [("f.csv", *line) for line in enumerate(lines, 1)], CSV_LINES
    )


def test_fields_are_unquoted_and_numbers_rounded(spark):
    long_name = 'a "b", ' * 20_000
    quoted_name = '"' + long_name.replace('"', '""') + '"'
    numeric_fields = {"asl": '"17.65"', "wrt_prem": "-0.5"}
    row = policy(
        insrd_name=quoted_name, insrd_st='"NULL"', pol_type=" pkg ", **numeric_fields
    )
    (record,) = accepted_records(
        create_csv_lines_df(spark, [CSV_HEADER, csv_line(row)])
    ).collect()
    assert (record.insrd_name, record.insrd_st, record.pol_type) == (
        long_name,
        None,
        " pkg ",
    )
    assert (record.asl, record.wrt_prem, record.pd_indem) == (Decimal("17.7"), -1, None)


def test_malformed_lines_are_rejected_individually_with_reason(spark):
    expected_errors = {
        "": ("BAD_SHAPE", None),
        csv_line(policy()) + ",": ("BAD_SHAPE", None),
        csv_line(policy(insrd_name='"never closed')): ("BAD_SHAPE", None),
        csv_line(policy(insrd_name='in"side', asl="x")): ("BAD_SHAPE", None),
        csv_line(policy(wrt_prem='"1,250"', pd_alae="x")): ("BAD_NUMBER", "wrt_prem"),
        csv_line(policy(class_cd=" 12")): ("BAD_NUMBER", "class_cd"),
        csv_line(policy(case_rsv="9" * 37 + ".95")): ("BAD_NUMBER", "case_rsv"),
        CSV_HEADER: ("BAD_NUMBER", "insrd_zip"),
    }
    lines_df = create_csv_lines_df(
        spark,
        [CSV_HEADER, *expected_errors, csv_line(policy(case_rsv="9" * 37 + ".94"))],
    )
    rejected_rows = rejected_lines(lines_df).collect()
    assert {
        row.line_text: (row.reason, row.bad_column) for row in rejected_rows
    } == expected_errors
    assert accepted_records(lines_df).count() == 1


def test_multiline_record_is_rejected_line_by_line(spark, tmp_path):
    records = [
        csv_line(policy(insrd_name=name)) for name in ('"a\nb"', "whole", '"c\rd"')
    ]
    (tmp_path / "a.csv").write_bytes("\n".join([CSV_HEADER, *records]).encode())
    with open_lines(spark, str(tmp_path)) as lines_df:
        assert [row.insrd_name for row in accepted_records(lines_df).collect()] == [
            "whole"
        ]
        rejected_rows = rejected_lines(lines_df).select("line_no", "reason").collect()
    assert_same_rows(
        rejected_rows, [(line_no, "BAD_SHAPE") for line_no in (2, 3, 5, 6)]
    )


def test_invalid_header_rejects_entire_file(spark):
    lines_df = create_csv_lines_df(spark, [f"{CSV_HEADER} ", csv_line(policy())])
    assert [row.reason for row in rejected_lines(lines_df).collect()] == [
        "BAD_HEADER"
    ] * 2
    assert accepted_records(lines_df).isEmpty()
