import re
from pathlib import Path

from accessio import cli, llm
from accessio.llm import queries
from accessio.llm.token_store import read_token_store
from tests.llm.samples import collect_by_id, random_passage, table

README = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job():
    assert [
        job
        for job in cli.get_public_functions(queries)
        if f"`{job.__name__}`" not in README
    ] == []


def test_readme_example_runs(spark, tmp_path):
    docs = table(
        spark, [(n, random_passage(seed, 50), "en") for n, seed in enumerate((1, 1, 2))]
    )
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"spark": spark, "docs": docs, "store_dir": str(tmp_path)})
    assert collect_by_id(read_token_store(spark, str(tmp_path)), "ids").keys() == {0, 2}
