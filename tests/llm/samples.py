"""Small made-up documents with odd rows, for the tests of the corpus operators."""

import random
import re
import string

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return WORD.findall(text or "")


def documents(seed=5, count=120):
    """Rows with shared passages, near and exact copies, nulls, empty and long texts, repeated rows and ids."""
    rng = random.Random(seed)
    syllables = {"en": ["the", "ing", "er", "on", "th"], "de": ["ung", "sch", "ä", "ein", "ch"]}

    def sentence(lang, size):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) + rng.choice(["", "", ",", "."]) for _ in range(size))

    passages = {lang: [sentence(lang, 40) for _ in range(2)] for lang in syllables}
    rows = []
    for i in range(count):
        lang = rng.choice(["en", "en", "de"])
        text = sentence(lang, rng.choice([3, 25, 60, 150]))
        if i % 7 == 0:
            text += "\n" + rng.choice(passages[lang]) + "\t\r\n" + sentence(lang, 20)
        if i % 11 == 0 and rows:
            _, text, lang, *_ = rows[-1]
        if i % 13 == 0 and rows and rows[-1][1]:
            _, text, lang, *_ = rows[-1]
            text += " more"
        rows.append((i * 3, text, lang, "src", len(text or "")))
    rows += [(1000, None, "en", None, None), (1001, "", None, "x", 0), (1002, " \t\n ", "en", "x", 4), (1003, "同じ 言葉 é x 😀 \x00", "en", "x", 9),
             (1004, "same " * 3000, "en", "x", 15000), (1005, "x" * 20000, "en", "x", 20000), (-5, rows[0][1], "en", "x", 1)]
    rows += [rows[3], rows[3], (rows[4][0], "another text with an id that is taken", "en", "x", 1)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows, parts=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)
