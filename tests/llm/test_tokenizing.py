import subprocess
import sys
from pathlib import Path

import linegauge

# The script encodes 16 MB of synthetic text in which each word is a hexadecimal number.
ENCODE_AND_MEASURE_SCRIPT = r"""
import json, os, re
from pathlib import Path
import numpy as np
from linegauge.llm import tokenizing

def megabytes():
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10

definition = Path(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_TOKENIZER).read_text("utf-8")
token_bytes = tokenizing._token_bytes(json.loads(definition), 1 << 16)
numbers = np.random.default_rng(0).integers(200_000, size=(4, 700, 1000))
batches = [[" ".join(map("{:x}".format, text.tolist())).encode() for text in batch] for batch in numbers]
tokenizing.Encoder(definition, token_bytes).encode([b"warm up"])
before, encoder = megabytes(), tokenizing.Encoder(definition, token_bytes)
for texts in batches:
    encoder.encode(texts)
del encoder
print(megabytes() - before)
"""


def test_deleted_encoder_releases_memory():
    command = [sys.executable, "-c", ENCODE_AND_MEASURE_SCRIPT]
    repo_root = Path(linegauge.__file__).parents[1]
    assert int(subprocess.check_output(command, cwd=repo_root, timeout=300)) < 20
