"""``python -m eventweir.llm``, or the file to give to ``spark-submit``."""

from eventweir.cli import main
from eventweir.llm import jobs

if __name__ == "__main__":
    main(package=jobs)
