"""Run a text job from the command line: ``python -m foldwise.llm JOB DATA_DIR --out OUT_DIR``."""

from foldwise.cli import main

if __name__ == "__main__":
    main(modules=["foldwise.llm.jobs"])
