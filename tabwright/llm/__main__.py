"""``python -m tabwright.llm`` lists and runs the corpus jobs."""

from tabwright.cli import main
from tabwright.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
