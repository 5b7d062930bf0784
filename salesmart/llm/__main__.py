"""``python -m salesmart.llm``: run a corpus operator on the tables in a directory."""

from salesmart import cli
from salesmart.llm import queries

if __name__ == "__main__":
    cli.main(functions=cli.find_module_jobs(queries))
