from flowwarden.llm import cli
from tests.llm.support import make_df


def test_passes_block_list_and_rules_to_url_filter(spark, tmp_path, out):
    pages = [
        (1, "http://a.example/"),
        (2, "http://b.example/"),
        (3, "http://c.example/"),
    ]
    make_df(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    (tmp_path / "list.txt").write_text("a.example\nb.example\n")
    options = [
        "--data-dir",
        str(tmp_path),
        "--block-list",
        f"{tmp_path}/list.txt",
        "--allow",
        "b.example/",
    ]
    cli.main(["--save", out, "filter_urls", *options], spark)
    assert [row.verdict for row in sorted(spark.read.parquet(out).collect())] == [
        "block",
        "allow",
        "allow",
    ]


def test_runs_job_as_subcommand(spark, tiny_dir, capsys):
    cli.main(["--show", "1", "scan_licenses", "--data-dir", tiny_dir], spark)
    assert "base_labels" in capsys.readouterr().out
