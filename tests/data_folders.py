"""Where the tests find stored tables."""

import os


def sf_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
