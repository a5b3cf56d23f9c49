"""Small test corpora and pure-Python reference implementations of the operators.

All texts in this module are synthetic.
"""

import random
import re
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import lit

from reelwise.runtime import create_local_table

WHITESPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "text_hash score spans tagged size copies row row_hash stratum weight rank key mask position "
    "fingerprint component_id count col pos kind start end term keep n_lines shard origin toxic "
    "label host path rule verdict id vector bucket cell item_id containment n_rows"
).split()


def make_documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded = [(*row, "web")[:3] for row in rows]
    df = create_local_table(spark, padded, "doc_id BIGINT, text STRING, source STRING")
    return with_clashing_columns(df.repartition(3))


def with_clashing_columns(df):
    """Add columns that collide with internal names. Operators must tolerate and preserve them."""
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def random_text(seed, n_words):
    """Generate seeded random text from a vocabulary of thousands of words."""
    rng = random.Random(seed)
    syllables = "ba ke di mo lu ra se ti no vu ré zö".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows():
    """Return null, empty, blank and very long texts, duplicate rows, and duplicate and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (9004, random_text("long", 40_000)),
        (9005, random_text("twice", 60)),
        (9005, random_text("twice", 60)),
        (9006, random_text("one id", 60)),
        (9006, random_text("two texts", 60)),
        (-(2**63), "Ünïcödé 😀 ΣΊΣΥΦΟΣ 漢字\u00a0and\u2003more\x00"),
        (2**63 - 1, "x" * 70_000),
        (None, random_text("no id", 60)),
    ]


def normalize_rows(rows):
    """Drop rows with a null ID and replace null texts with empty strings."""
    return [(row[0], row[1] or "", *row[2:]) for row in rows if row[0] is not None]


def read_sample_rows(data_dir, table, *columns):
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def ascii_lower(text):
    return text.translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def simhash(text, length=3):
    words = split_on_whitespace(ascii_lower(text or ""))
    starts = range(max(len(words) - length + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + length]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def least_connected(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbors, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def near_duplicate_pairs(fingerprints, max_distance=3):
    values = sorted(set(fingerprints))
    return [
        (left, right)
        for i, left in enumerate(values)
        for right in values[:i]
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def duplicate_byte_masks(texts, length):
    """Return a mask per text marking bytes in any `length`-byte substring seen more than once."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
    return masks


def normalized_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, length=5):
    words = normalized_words(text)
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def find_contamination(docs, items, threshold=0.8):
    """Count the (doc_id, item_id, containment) matches with containment of at least `threshold`."""
    sized_items = [
        (i, text, min(len(normalized_words(text)), 5))
        for i, text in set(items)
        if i is not None
    ]
    item_shingles = [(i, n, shingles(text, n)) for i, text, n in sized_items if n]
    lengths = {n for _, n, _ in item_shingles}
    doc_shingles = [
        (doc_id, {n: shingles(text, n) for n in lengths}) for doc_id, text in docs
    ]
    scores = (
        (d, i, len(doc[n] & item) / len(item))
        for d, doc in doc_shingles
        for i, n, item in item_shingles
    )
    return Counter(match for match in scores if match[2] >= threshold)
