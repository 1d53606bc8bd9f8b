"""Tests that Python workers release freed task memory to the operating system."""

import subprocess
import sys
from pathlib import Path

# Fragments the heap with 200 MB of freed blocks between live ones, then prints RSS growth in MB.
TASK_SCRIPT = """
import resource
import pyarrow as pa
from playmart.llm.tasks import releasing

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * resource.getpagesize() // 2**20

def step(batches):
    blocks = [b"x" * 50_000 for _ in range(4000)]
    kept.extend(blocks[::-100])
    yield from batches

kept, batch, before = [], pa.record_batch({"n": [1]}), resident()
assert list(releasing(step)(iter([batch]))) == [batch]
print(resident() - before)
"""


def test_releases_freed_memory_after_task_completes():
    rss_growth_mb = subprocess.check_output(
        [sys.executable, "-c", TASK_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(rss_growth_mb) < 50
