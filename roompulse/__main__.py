"""Run as `python -m roompulse`, or pass this file to `spark-submit`."""

from roompulse.cli import main

if __name__ == "__main__":
    main()
