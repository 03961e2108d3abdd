"""Tests for the corpus operators' CLI. All texts and URLs are synthetic."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from opsglass.llm import cli
from tests.building import rows_to_arrow
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes a Parquet table and returns its path."""

    def write_table(name, schema, rows):
        pq.write_table(rows_to_arrow(schema, rows), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"opsglass.llm {command}" in capsys.readouterr().out


def test_clean_mix_and_tokenize_end_to_end(spark, stored, dest, tokenizer_path):
    rows = [
        (1, f"{generate_text(1, 10)}\nBuy now.", "books"),
        (2, generate_text(2, 10), "web"),
        (3, generate_text(3, 4, 4), "books"),
    ]
    raw_path = stored("raw", "doc_id long, text string, source string", rows)
    cli.main(
        [
            "clean",
            "--documents",
            raw_path,
            "--min-words",
            "5",
            "--phrases",
            "buy now",
            "--out",
            f"{dest}/clean",
        ]
    )
    cli.main(
        [
            "mix",
            "--documents",
            f"{dest}/clean",
            "--weights",
            "books=1",
            "--out",
            f"{dest}/mix",
        ]
    )
    tokenizer_args = ["--tokenizer-path", tokenizer_path(), "--end-id", "2"]
    cli.main(
        [
            "write-tokens",
            "--documents",
            f"{dest}/mix",
            "--dest",
            f"{dest}/tokens",
            *tokenizer_args,
        ]
    )
    cli.main(["read-tokens", "--store", f"{dest}/tokens", "--out", f"{dest}/ids"])
    expected_ids = (
        Tokenizer.from_file(tokenizer_path())
        .encode(generate_text(1, 10), add_special_tokens=False)
        .ids
    )
    assert_rows(
        spark.read.parquet(f"{dest}/ids").select("doc_id", "ids"),
        [(1, [*expected_ids, 2])] * 2,
    )


def test_filter_urls_classifies_hosts_without_rules_or_labels(spark, stored, dest):
    bodies = {"good.test": generate_text(1, 30), "junk.test": "Home | News | Shop"}
    rows = [
        (n, f"https://{host}/{n}", f"<p>{body}</p>")
        for host, body in bodies.items()
        for n in range(20)
    ]
    pages_path = stored("pages", "page_id long, url string, html string", rows)
    cli.main(["filter-urls", "--pages", pages_path, "--out", f"{dest}/verdicts"])
    verdicts = (
        spark.read.parquet(f"{dest}/verdicts").select("host", "verdict").distinct()
    )
    assert_rows(verdicts, [("good.test", "allow"), ("junk.test", "block")])


@pytest.mark.parametrize(
    "command, option", [("clean", "--documents"), ("read-tokens", "--store")]
)
def test_missing_path_exits_with_clear_error(dest, capsys, command, option):
    with pytest.raises(SystemExit, match="1"):
        cli.main([command, option, f"{dest}/typo"])
    assert "there is no" in capsys.readouterr().err
