"""The library imports on its own: no module pulls in the entry glue or its helpers."""

import importlib
import sys

import lendscope


def test_every_module_imports_alone():
    import os
    import subprocess

    root = os.path.dirname(os.path.dirname(os.path.abspath(lendscope.__file__)))
    code = ("import importlib, pkgutil, sys, lendscope\n"
            "names = [m.name for m in pkgutil.walk_packages(lendscope.__path__, 'lendscope.')]\n"
            "[importlib.import_module(n) for n in names]\n"
            "assert len(names) > 20\n"
            "assert '_checks' not in sys.modules and '__spark_entry__' not in sys.modules\n")
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
