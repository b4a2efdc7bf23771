import re
import subprocess
import sys
from pathlib import Path

import pytest
from starmart.plans import tables
from starmart.streaming.boards import MerchantWorkload
from tests import tiny

pytestmark = pytest.mark.usefixtures("spark")


def test_cli_exits_non_zero_on_failure(tmp_path):
    command = [
        sys.executable,
        "-m",
        "starmart",
        "refresh",
        str(tmp_path),
        str(tmp_path / "warehouse"),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and "raw_customers" in result.stderr
