"""Run one corpus job: ``python -m dimweave.llm``."""

from dimweave.llm.cli import main

if __name__ == "__main__":
    main()
