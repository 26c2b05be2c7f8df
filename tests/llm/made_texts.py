"""Invented documents for the operator tests: ordinary, copied, junk and odd rows."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["an", "the", "on", "er", "st", "ou", "ä", "né", "ty", "re", "lo", "mi"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, kept string"


def sentence(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def documents():
    """Rows of SCHEMA; the last two columns clash with names that operators use."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(40, 300)) for _ in range(60)]
    texts += [t.replace(" ", "  ", 3) + "\n" for t in texts[:10]]  # equal but for white space
    for t in texts[10:30]:  # one word changed
        words = t.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, None, "", " \t\n", "one", "two words", " ", "a b", "日本語 テスト 🙂", "x" * 50_000]
    texts += ["same line here\n" * 40, "### $$$ %%% " * 60, sentence(rng, 20_000), texts[0], texts[0]]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None]), len(t or ""), "x", "y") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return rows
