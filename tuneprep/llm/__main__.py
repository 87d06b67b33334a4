"""Command-line entry point for the corpus plans."""

from tuneprep import cli
from tuneprep.llm import plans

if __name__ == "__main__":
    cli.main(modules=[plans], description="Turn a raw text corpus into training data.")
