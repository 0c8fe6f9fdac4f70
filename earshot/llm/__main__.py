"""Run a corpus job from the command line."""

import sys

from earshot.cli import main
from earshot.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
