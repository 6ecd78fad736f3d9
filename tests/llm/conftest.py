import io
import pickle

import pytest
from pyspark import cloudpickle
from pyspark.sql.classic.dataframe import DataFrame


class LibraryFreeUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "accessio"
        ), f"executors would need {module}.{name}"
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail the test if a ``mapInArrow`` function needs the library installed on executors.

    Local workers can import the library, which would otherwise hide the dependency.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def checked_map_in_arrow(df, function, schema):
        LibraryFreeUnpickler(io.BytesIO(cloudpickle.dumps(function))).load()
        return original_map_in_arrow(df, function, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", checked_map_in_arrow)
