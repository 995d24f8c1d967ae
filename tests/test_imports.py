"""Every module imports without a running Spark session."""

import pkgutil
import subprocess
import sys
from pathlib import Path

import fleetledger


def test_modules_import_without_session():
    names = [m.name for m in pkgutil.walk_packages(fleetledger.__path__, "fleetledger.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    root = str(Path(fleetledger.__file__).resolve().parents[1])
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
