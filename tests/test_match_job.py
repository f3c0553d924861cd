"""End-to-end tests for the file-based match job. The malformed input line is synthetic."""

import json

import pytest

from shelfmatch import BadInputError, run_match_job
from shelfmatch.cli import main
from shelfmatch.plans.job.queries import match_job, strict_input_check
from shelfmatch.settings import ROWS_PER_TASK
from shelfmatch.sources.files import publishing
from shelfmatch.sources.results import read_results

PRODUCT = {
    "product_name": "Acme_QX-750",
    "manufacturer": "Acme",
    "model": "QX-750",
    "family": "Orbit",
    "announced-date": "2021-09-14T08:30:00.000+02:00",
}


def listing(title, price="35.90"):
    return {"title": title, "manufacturer": "Acme", "currency": "CAD", "price": price}


RANKED_LISTINGS = [
    listing("Neu: Acme Orbit QX-750 weiß"),
    listing("Acme QX-750 Orbit"),
    listing("Orbit QX-750 by Acme"),
]
EXPECTED_RESULT = [{"product_name": "Acme_QX-750", "listings": RANKED_LISTINGS}]


@pytest.fixture
def paths(tmp_path):
    """Write sample inputs and return the products, listings and output paths."""
    products = [PRODUCT, PRODUCT | {"model": "ZZ-1"}]
    listings = [
        *reversed(RANKED_LISTINGS),
        listing("Acme QX-750 Orbit", "35.9"),
        listing("Tripod"),
    ]
    (tmp_path / "products.txt").write_text("\n".join(map(json.dumps, products)))
    (tmp_path / "inbox").mkdir()
    lines = [*map(json.dumps, listings), "", '{"title": "cut off']
    (tmp_path / "inbox" / "listings.txt").write_text("\n".join(lines))
    return [tmp_path / name for name in ("products.txt", "inbox", "result")]


def read_output(output_dir):
    files = sorted(output_dir.glob("part-*"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]


def build_cli_args(paths):
    return [
        f"--{name}={path}"
        for name, path in zip(("products", "listings", "output"), paths)
    ]


def test_job_writes_results_quarantine_and_report(spark, paths):
    report = run_match_job(spark, *map(str, paths)).report
    assert read_output(paths[2]) == EXPECTED_RESULT
    quarantined = read_output(paths[2].with_name("result-quarantine"))
    assert [(row["source"], row["reason"]) for row in quarantined] == [
        ("listings", "malformed")
    ]
    assert (report.product_count, report.listing_count, report.bad_lines) == (2, 5, 1)
    assert (report.product_coverage, report.listing_coverage) == (1 / 2, 3 / 5)


def test_rerun_overwrites_output_only_on_success(spark, paths, capsys):
    assert main(["match", *build_cli_args(paths), "--preview=1"]) == 0
    *preview, report = capsys.readouterr().out.splitlines()
    assert [line.partition("] ")[2] for line in preview] == [
        repr(x["title"]) for x in RANKED_LISTINGS
    ]
    assert "3 of 5 listings" in report

    assert (
        main(["match", *build_cli_args(paths), "--similarity-cutoff=6", "--strict"])
        == 1
    )
    assert read_output(paths[2]) == EXPECTED_RESULT

    assert main(["match", *build_cli_args(paths), "--similarity-cutoff=6"]) == 0
    assert read_output(paths[2]) == [
        EXPECTED_RESULT[0] | {"listings": RANKED_LISTINGS[:1]}
    ]


def test_strict_mode_reports_bad_input_and_writes_no_output(spark, paths):
    with pytest.raises(BadInputError, match="malformed in .*listings.txt"):
        run_match_job(spark, *map(str, paths), strict=True)
    assert not paths[2].exists()


def test_strict_replay_reports_source_file_and_preserves_output(
    spark, small_dir, tmp_path
):
    output = tmp_path / "result"
    rejected = (
        strict_input_check(spark, small_dir, str(output))
        .filter("NOT accepted")
        .collect()
    )
    files_before = sorted(output.iterdir())
    with pytest.raises(BadInputError) as exc_info:
        match_job(spark, small_dir, output_path=str(output), strict=True)
    assert any(
        f"file_name={file.file_name}/" in str(exc_info.value) for file in rejected
    )
    assert files_before and sorted(output.iterdir()) == files_before


@pytest.mark.parametrize("page_size", [1, 2])
def test_paginated_results_write_one_line_per_product(
    spark, paths, configure, page_size
):
    configure(ROWS_PER_TASK, page_size)
    expected = [*EXPECTED_RESULT]
    for model, count in [("LM-11", 1), ("RT-22", 7), ("VB-33", 4)]:
        name = f'"{model}" }}'
        with paths[0].open("a") as products_file:
            products_file.write(
                "\n" + json.dumps(PRODUCT | {"model": model, "product_name": name})
            )
        listings = [listing(f"Acme Orbit {model} }}] {n}") for n in range(count)]
        (paths[1] / model).write_text("\n".join(map(json.dumps, reversed(listings))))
        expected.insert(-1, {"product_name": name, "listings": listings})

    run_match_job(spark, *map(str, paths))
    assert (
        sorted(read_output(paths[2]), key=lambda record: record["product_name"])
        == expected
    )
    sizes = sorted(
        row.group_size for row in read_results(spark, str(paths[2])).collect()
    )
    assert sizes == [size for size in (1, 3, 4, 7) for _ in range(size)]


def test_rejects_output_path_containing_an_input(spark, paths, tmp_path):
    with pytest.raises(ValueError, match="must not overlap"):
        run_match_job(spark, str(paths[0]), str(paths[1]), str(tmp_path))


def test_interrupted_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    with pytest.raises(InterruptedError), publishing(spark, path) as staging_dir:
        spark.range(5).write.parquet(staging_dir)
        raise InterruptedError
    assert spark.read.parquet(path).count() == 3


@pytest.mark.usefixtures("spark")
def test_stream_command_matches_batch_output(paths, tmp_path):
    assert (
        main(["stream", *build_cli_args(paths), f"--state={tmp_path / 'state'}"]) == 0
    )
    assert read_output(paths[2]) == EXPECTED_RESULT


def test_query_command_writes_parquet(spark, small_dir, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(["query", "edit_distance", "--tables", small_dir, "--output", output]) == 0
    )
    assert spark.read.parquet(output).columns == [
        "pair_id",
        "edits",
        "relative_distance",
    ]
