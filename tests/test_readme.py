import re
from pathlib import Path

from accessio import cli
from accessio.model.specimens import GATHERING, STAGING
from tests.support.compare import stored_ids
from tests.support.rows import make_df, record

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_lists_all_jobs():
    assert [
        job.__name__ for job in cli.get_all_jobs() if f"`{job.__name__}`" not in README
    ] == []


def test_readme_examples_run(spark, warehouse):
    namespace = {
        "spark": spark,
        "warehouse_dir": warehouse.root,
        "collector_id": 1,
        "site_id": 2216,
    }
    namespace["staging"] = make_df(spark, STAGING, record())
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert (
        stored_ids(warehouse, GATHERING),
        namespace["warehouse"].last_id(GATHERING),
    ) == ([1], 2)
    assert stored_ids(warehouse, namespace["loan"]) == [1, 2]
