"""Every module imports without a running Spark session, so jobs can be imported before one starts."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import importlib, pkgutil
import ledgerlens
for module in pkgutil.walk_packages(ledgerlens.__path__, "ledgerlens."):
    importlib.import_module(module.name)
print("ok")
"""


def test_modules_import_without_a_session():
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip().endswith("ok")
