"""Command-line entry point: ``python -m accessio.llm JOB DATA_DIR [options]``."""

from accessio.cli import main, get_public_functions
from accessio.llm import queries

if __name__ == "__main__":
    main(jobs=get_public_functions(queries))
