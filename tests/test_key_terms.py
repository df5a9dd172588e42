"""Key terms against a plain computation."""

import math
import re
from collections import Counter, defaultdict

from tally.plans.key_terms import document_key_terms


def test_key_terms_equal_a_plain_computation(spark, workdir):
    # Made-up lines.
    rows = [("a", "The cat, the CAT; a_b 12"), ("a", ""), ("b", "the dog's tail"), ("c", "the 12 dogs"), ("c", "the élan Élan"), ("d", "the")]
    rows += [("a", " ".join(f"w{i}" for i in range(12)))]
    spark.createDataFrame(rows, "file_name string, value string").write.parquet(f"{workdir}/text_lines.parquet")
    counts = defaultdict(Counter)
    for name, value in rows:
        counts[name].update(w.lower() for w in re.findall(r"\w+", value))
    wanted = set()
    for name, own in counts.items():
        scores = [(-round(n * math.log(4 / sum(w in c for c in counts.values())), 6), w, n) for w, n in own.items()]
        best = sorted(s for s in scores if s[0])[:10]
        wanted |= {(name, w, i, n, -score) for i, (score, w, n) in enumerate(best, 1)}
    assert {tuple(r) for r in document_key_terms(spark, workdir).collect()} == wanted
