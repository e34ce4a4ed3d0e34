import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, awkward_dir, out):
    paths = {
        "data_dir": awkward_dir,
        "inbox_dir": f"{awkward_dir}/auction_bids.parquet",
        "output_dir": out.path,
    }
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    ):
        exec(example, {"spark": spark, **paths})
    assert (out / "linear").has_manifest() and (out / "bidders").finished("batch=*")
