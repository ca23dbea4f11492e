import random
import re
from collections import Counter

from adlens.llm import quality_rules
from tests.llm.made_up import documents, odd_texts, words


def _expected(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(found[k:k + 5]) for k in range(len(found) - 4))
    covered = {k + j for k in range(len(found) - 4) if seen[tuple(found[k:k + 5])] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_match_a_plain_count(spark):
    draw = random.Random(3)
    lines = [" ".join(words(k, 6)) + draw.choice(["", " ###", "\r"]) for k in range(8)]
    texts = odd_texts() + ["\n".join(draw.choice(lines) for _ in range(draw.randint(1, 12))) for _ in range(60)]
    rows = quality_rules.quality_rules(documents(spark, texts)).select("doc_id", "verdict.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _expected(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_prose_stays_and_repetition_and_noise_go(spark):
    noise = random.Random(5)
    texts = [" ".join(words(1, 30)), " ".join(words(2, 2000)),
             " ".join("".join(chr(noise.randint(0x4E00, 0x9FFF)) for _ in range(20)) for _ in range(400)),
             " ".join(f"{k}aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" for k in range(300))]
    kept = quality_rules.keep_good(documents(spark, texts))
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 1]
    assert kept.columns == documents(spark, []).columns


def test_noise_is_found_at_the_start_and_at_the_end(spark):
    # The noise is random characters made up for this test.
    draw = random.Random(7)
    noise = "".join(chr(draw.randint(33, 126)) for _ in range(4090))
    texts = []
    for chunks in (1, 2, 4):
        prose = " ".join(words(chunks, 1000 * chunks))[:4096 * chunks]
        texts += [prose, f"{noise} {prose}", f"{prose} {noise}"]
    rows = quality_rules.quality_rules(documents(spark, texts)).select("doc_id", "verdict.*").orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False] * 3
    assert not any(r.base_failed for r in rows)


def test_empty_table(spark):
    assert quality_rules.quality_rules(documents(spark, [])).count() == 0
