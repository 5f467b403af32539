"""Entry point for ``python -m clickmill`` and ``spark-submit clickmill/__main__.py``."""

from clickmill.cli import main

if __name__ == "__main__":
    main()
