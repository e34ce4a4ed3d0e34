"""Tests for the corpus operators' README example and command-line entry points."""

import re
import runpy
from pathlib import Path

from tallyfit import llm
from tallyfit.llm.__main__ import main


def test_readme_example_runs(spark, small_corpus_dir, tokenizer_dir, out):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    paths = {
        "data_dir": small_corpus_dir,
        "tokenizer_dir": tokenizer_dir,
        "output_dir": out.path,
    }
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1],
        {"spark": spark, **paths},
    )
    assert not out.read("sequences").isEmpty()


def test_job_cli_writes_output(spark, small_corpus_dir, out):
    main(["token_counts", "--data", small_corpus_dir, "--output", out.path])
    assert (
        out.read("token_counts").count()
        == spark.read.parquet(f"{small_corpus_dir}/documents.parquet").count()
    )


def test_pipeline_cli_writes_every_stage(empty_corpus_dir, out, monkeypatch):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", empty_corpus_dir, out.path])
    stages = runpy.run_module("corpus_pipeline", run_name="__main__")["STAGES"]
    assert all(out.read(name).isEmpty() for name, _ in stages)
