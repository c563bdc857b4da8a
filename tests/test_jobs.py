"""Tests for the output of the batch jobs, including reruns."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException

from bordereau.book import Book
from bordereau.history.store import apply_deliveries
from bordereau.jobs import build
from bordereau.jobs.audit import store_violations
from bordereau.jobs.build import publish_calendar, publish_fact, publish_valuations
from bordereau.jobs.gated import build_with_gates, has_error
from bordereau.jobs.loading import load_csv_feed, load_user_lookups
from bordereau.jobs.quarantine import build_with_quarantine
from bordereau.operators import joins
from bordereau.plans.calendar import Calendar
from bordereau.plans.fact import Layers
from bordereau.plans.layouts import STANDARD_LAYOUT
from bordereau.plans.lookups import STANDARD_LOOKUPS
from bordereau.plans.staging import Feed
from bordereau.plans.submission import Submission
from bordereau.quality.checks import run_checks
from bordereau.quality.suite import FACT_CHECKS, Suite
from bordereau.sources import fact_table
from bordereau.sources.fact_table import read_fact
from bordereau.sources.tables import replace_partitions
from tests.books import claim, policy, to_frame, write_rows
from tests.comparing import assert_same_rows
from tests.plans import explain, settings

MARCH, JUNE = date(2024, 3, 31), date(2024, 6, 30)


def build_feed(spark, *rows, **submission_kwargs):
    return Feed(to_frame(spark, rows), Submission(**submission_kwargs))


def stored(spark, path, *columns):
    return read_fact(spark, str(path)).select(*columns).collect()


def test_publish_fact_overwrites_table_regardless_of_eval_date(spark, tmp_path):
    for eval_date in (MARCH, JUNE, JUNE):
        publish_fact(
            Layers([build_feed(spark, policy(), eval_date=eval_date)]), str(tmp_path)
        )
    assert_same_rows(
        stored(spark, tmp_path, "submission_id"), [("CARRIER_B_20240630",)]
    )


def test_failed_build_preserves_existing_table(spark, tmp_path):
    fact_path = f"{tmp_path}/fact"
    publish_fact(Layers([build_feed(spark, policy())]), fact_path)
    overflow_path = write_rows(tmp_path / "feed.parquet", [policy(wrt_prem=10**20)])
    with pytest.raises(ArithmeticException):
        publish_fact(Layers([Feed.read(spark, overflow_path)]), fact_path)
    assert_same_rows(stored(spark, fact_path, "wprem"), [(1000,)])


@pytest.mark.parametrize(
    "job",
    [
        lambda book, path: publish_fact(book.layers(), path),
        lambda book, path: publish_fact(book.combined_layers(), path),
        lambda book, path: publish_valuations(book.carrier_b(), [MARCH, JUNE], path),
        lambda book, path: apply_deliveries(
            book.table("delivery_rows"), book.table("deliveries"), path
        ),
    ],
    ids=["one carrier", "two carriers", "backfill", "history"],
)
def test_fact_files_are_partitioned_and_sorted(spark, awkward_book, tmp_path, job):
    row_count = job(Book(spark, awkward_book), str(tmp_path)).count()
    files = tmp_path.glob("carrier_code=*/submission_id=*/*.parquet")
    years = [
        pq.ParquetFile(file).read(["year"])["year"].fill_null(0).to_pylist()
        for file in files
    ]
    assert sum(map(len, years)) == row_count > 0
    assert all(file_years == sorted(file_years) for file_years in years)


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    publish_valuations(
        build_feed(spark, policy(pol_nbr="old")), [MARCH, JUNE, JUNE], str(tmp_path)
    )
    publish_valuations(build_feed(spark, policy(pol_nbr="new")), [JUNE], str(tmp_path))
    actual = stored(spark, tmp_path, "eval_date", "policy_id")
    assert_same_rows(actual, [(MARCH, "old"), (JUNE, "new")])

    publish_valuations(build_feed(spark, policy(asl="5.2")), [MARCH], str(tmp_path))
    assert_same_rows(stored(spark, tmp_path, "eval_date", "policy_id"), [(JUNE, "new")])


def test_backfill_sorts_before_replicating_rows(
    spark, awkward_book, tmp_path, monkeypatch
):
    plans, original_conf = [], spark.conf.getAll

    def write_spy(df, *args):
        plans.append(explain(df, "simple"))
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 2
        replace_partitions(df, *args)

    monkeypatch.setattr(fact_table, "replace_partitions", write_spy)
    publish_valuations(
        Book(spark, awkward_book).carrier_b(), [MARCH, JUNE], str(tmp_path)
    )
    after_sort, before_sort = plans[0].split(" Sort ")
    assert "eval_date" in after_sort and "eval_date" not in before_sort
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("carrier", [Book.carrier_b, Book.carrier_a])
def test_backfill_matches_per_date_builds(
    spark, awkward_book, tmp_path, monkeypatch, carrier
):
    monkeypatch.setattr(build, "DATES_PER_TASK", 2)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    dup_key_lookup = replace(
        STANDARD_LOOKUPS.coverage, contents=[("171", "OCC"), ("171", "CM")]
    )
    lookups = replace(STANDARD_LOOKUPS, coverage=dup_key_lookup)
    feeds = {
        day: carrier(Book(spark, awkward_book, day)) for day in (JUNE, date.max, MARCH)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        backfill_df = publish_valuations(
            feeds[JUNE], [*feeds, JUNE], str(tmp_path), lookups
        )
    expected = [
        row for feed in feeds.values() for row in Layers([feed], lookups).fact.collect()
    ]
    assert expected
    assert_same_rows(backfill_df.collect(), expected)
    for file in tmp_path.glob("*/*/*.parquet"):
        years = pq.ParquetFile(file).read(["year"])["year"].fill_null(0).to_pylist()
        assert years == sorted(years)


def test_backfill_rerun_recovers_from_partial_commit(spark, tmp_path):
    feed = build_feed(spark, policy())
    publish_valuations(feed, [MARCH, JUNE], str(tmp_path))
    # Simulate a crash with one submission committed and the other in Spark's staging directory.
    staging_dir = tmp_path / ".spark-staging-killed" / "carrier_code=CARRIER_B"
    staging_dir.mkdir(parents=True)
    june_partition = tmp_path / staging_dir.name / "submission_id=CARRIER_B_20240630"
    june_partition.rename(staging_dir / june_partition.name)
    assert_same_rows(stored(spark, tmp_path, "eval_date"), [(MARCH,)])

    publish_valuations(feed, [MARCH, JUNE], str(tmp_path))
    assert_same_rows(stored(spark, tmp_path, "eval_date"), [(MARCH,), (JUNE,)])


@pytest.mark.parametrize(
    ("row", "statuses", "published"),
    [
        (claim(pd_indem=500), "pass pass pass pass pass pass pass pass", "P1"),
        (
            claim(pd_indem=500, insrd_st=None),
            "pass pass pass pass pass pass pass warn",
            "P1",
        ),
        (policy(wrt_prem=-5), "pass warn pass warn pass pass pass error", "P1"),
        (policy(asl="5.2", eff_dt="soon"), "pass error" + " skipped" * 6, "earlier"),
    ],
)
def test_only_upstream_errors_block_publishing(
    spark, tmp_path, row, statuses, published
):
    publish_fact(Layers([build_feed(spark, policy(pol_nbr="earlier"))]), str(tmp_path))
    results = build_with_gates(Layers([build_feed(spark, row)]), str(tmp_path))
    assert [result.status for result in results] == statuses.split()
    assert has_error(results) == ("error" in statuses)
    assert_same_rows(stored(spark, tmp_path, "policy_id"), [(published,)])


def test_build_fails_fast_on_invalid_lookup(spark, tmp_path):
    coverage = replace(STANDARD_LOOKUPS.coverage, contents=[("171", None)])
    layers = Layers(
        [build_feed(spark, policy())], replace(STANDARD_LOOKUPS, coverage=coverage)
    )
    results = build_with_gates(layers, f"{tmp_path}/fact")
    assert [result.status for result in results] == ["error"] + ["skipped"] * 7
    assert not (tmp_path / "fact").exists()


def test_fact_has_no_check_errors_after_quarantine(spark, awkward_book, tmp_path):
    feed = Book(spark, awkward_book).carrier_b()
    screened = build_with_quarantine(feed, f"{tmp_path}/fact", f"{tmp_path}/held")
    fact = read_fact(spark, f"{tmp_path}/fact")
    quarantined = spark.read.parquet(f"{tmp_path}/held")

    common_columns = ["policy_id", "claim_id", "wprem", "prem"]
    published = screened.where("outcome = 'published'").select(common_columns)
    assert_same_rows(fact.select(common_columns).collect(), published.collect())
    assert quarantined.count() == screened.where("outcome = 'quarantined'").count() > 0
    assert run_checks((fact, FACT_CHECKS)).where("status = 'error'").isEmpty()


def test_quarantine_keeps_raw_values_and_drops_pii(spark, tmp_path):
    output_paths = (f"{tmp_path}/fact", f"{tmp_path}/held")
    build_with_quarantine(
        build_feed(spark, policy(pol_nbr=None), policy()), *output_paths
    )
    build_with_quarantine(
        build_feed(spark, policy(eff_dt="soon", pol_type=" umb")), *output_paths
    )
    (row,) = spark.read.parquet(output_paths[1]).collect()
    assert (row.reasons, row.eff_dt, row.pol_type) == (
        "BAD_EFF_DATE;BAD_TYPE",
        "soon",
        " umb",
    )
    assert not row.asDict().keys() & set(STANDARD_LAYOUT.personal)
    assert read_fact(spark, output_paths[0]).isEmpty()


def test_violations_are_partitioned_by_check_and_cleared_when_it_passes(
    spark, tmp_path
):
    for row in (
        claim(pd_indem=500, insrd_st=None),
        claim(pd_indem=500, pol_type="umb"),
    ):
        layers = Layers([build_feed(spark, row)])
        store_violations(Suite(layers), layers.fact, str(tmp_path))
    (partition_dir,) = tmp_path.glob("*/*/*")
    assert (
        partition_dir
        == tmp_path / "layer=staged" / "column_name=top" / "kind=accepted_values"
    )
    partition_rows = spark.read.parquet(str(partition_dir)).collect()
    assert_same_rows(partition_rows, [("error", "P1", "C1", None, "UMB", None)])


def test_csv_directory_and_archive_load_same_rows(spark, sample_book, tmp_path):
    archive_path = Book(spark, sample_book).path("carrier_c_lines")
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    lines = pq.read_table(archive_path).to_pandas().sort_values("line_no")
    for file_name, file_lines in lines.groupby("file_name").line_text:
        (csv_dir / file_name).write_text("\n".join([*file_lines, ""]), encoding="utf-8")

    def load(source, output_dir):
        landed = load_csv_feed(
            spark, source, f"{output_dir}/landing", f"{output_dir}/rejected"
        )
        return landed.collect(), spark.read.parquet(f"{output_dir}/rejected").collect()

    landed, rejected = load(str(csv_dir), tmp_path / "from-files")
    landed_from_archive, rejected_from_archive = load(
        archive_path, tmp_path / "from-archive"
    )
    assert landed and rejected
    assert_same_rows(landed, landed_from_archive)
    assert_same_rows(rejected, rejected_from_archive)


def test_lookups_load_from_csv_and_are_overwritten_on_reload(spark, tmp_path):
    codes_path = tmp_path / "codes.csv"
    bands_path = tmp_path / "bands.csv"
    bands_path.write_text(
        "set_name,applies_to,band,band_min,band_max\ntiers,premium,01,0,\n"
    )
    for map_name in ("retired", "class_group"):
        codes_path.write_text(f"map_name,raw_code,mapped_code\n{map_name},00042,07\n")
        load_user_lookups(spark, str(codes_path), str(bands_path), f"{tmp_path}/book")
    book = Book(spark, f"{tmp_path}/book")
    (code,), (band,) = (
        book.table("code_maps").collect(),
        book.table("band_sets").collect(),
    )
    assert (code.map_name, code.raw_code, code.mapped_code) == (
        "class_group",
        "00042",
        "07",
    )
    assert (band.band, band.band_min, band.band_max) == ("01", 0, None)


@pytest.mark.parametrize(
    ("today", "first", "last"),
    [
        (date(2025, 12, 31), date(2015, 12, 31), date(2026, 1, 30)),
        (date(2024, 2, 29), date(2014, 2, 28), date(2024, 3, 30)),
        (date(2003, 5, 1), date(2000, 1, 1), date(2003, 5, 31)),
    ],
)
def test_calendar_spans_ten_years_and_thirty_days(spark, tmp_path, today, first, last):
    days = sorted(
        day for (day,) in publish_calendar(spark, today, str(tmp_path)).collect()
    )
    assert days == [
        date.fromordinal(n) for n in range(first.toordinal(), last.toordinal() + 1)
    ]


def test_published_calendar_is_empty_without_reference_date(spark, tmp_path):
    publish_calendar(spark, JUNE, str(tmp_path))
    publish_calendar(spark, None, str(tmp_path))
    assert pq.read_table(tmp_path).to_pydict() == {"date_day": []}


def test_calendar_is_empty_before_2000(spark):
    assert Calendar.around(date(1999, 1, 1)).days(spark).isEmpty()
