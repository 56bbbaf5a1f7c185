"""Where the test data lies."""

import os


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1) under the test-data root."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)
