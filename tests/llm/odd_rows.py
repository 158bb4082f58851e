"""Small documents and pages, made up for the tests, with the odd cases every operator must take."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, part string, spans int, digest string"
PAGE_SCHEMA = "page_id long, url string, html string, digest string, n int"


def texts(seed=1, n=30):
    rnd = random.Random(seed)
    words = ["the", "and", "word", "Über", "naïve", "x", "a,b", "1.5", "漢字", "🙂", "end.", "rate", "tone"]
    made = [" ".join(rnd.choice(words) for _ in range(rnd.choice([1, 2, 3, 60, 200]))) for _ in range(n)]
    made += [made[0], made[3], made[3], "", " \t\n ", None, "line one\nline one\n\n\nline  one\nline one", "a" * 5000, "▁ ▁▁x", "  two  blanks  ",
             "tab\there\x0bthere\x0cend\x1cnot\x85a\xa0break", "\x00 nul", "<s> </s> <0x41> <unk>", "word " * 3000]
    return made


def documents(spark, made=None, repeat=True):
    made = texts() if made is None else made
    rows = [(i * 3, t, [None, "en", "fr"][i % 3], [None, "s1", "s2", ""][i % 4], None, i, "p", 0, None) for i, t in enumerate(made)]
    return spark.createDataFrame(rows + rows[:2] * repeat, DOC_SCHEMA).repartition(3)
