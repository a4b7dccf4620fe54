"""Entry point for `python -m tickwright` and `spark-submit tickwright/__main__.py`."""

from tickwright.cli import main

if __name__ == "__main__":
    main()
