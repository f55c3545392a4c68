"""Small documents made up for the tests, with odd rows among them."""

import random

WORDS = "river stone lamp quiet under seven paper Cloud anchor .,; violet MARKET étude Straße über 7 42 don't".split()

SCHEMA = "doc_id long, text string, lang string, block int, score string"  # the last two clash with working names


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", rng.choice("abcdefgh")]) for _ in range(words))


def documents() -> list[tuple]:
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(40)]
    shared = sentence(rng, 30)
    texts += [f"{sentence(rng, 9)} {shared} {sentence(rng, 5)}" for _ in range(5)]
    base = sentence(rng, 200).split()
    for _ in range(8):  # near copies with one word changed each
        copy = list(base)
        copy[rng.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", "   \n\t ", "one", "two words", "x" * 3000, "y " * 4000, texts[0], texts[0], "a b  c\r\nd",
              "so <|endoftext|> it ends", "first line here\nsecond line there\nthird", "zero\nfirst line here\nsecond line there"]
    rows = [(i, t, "en" if i % 3 else "de", i, "s") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[1], None, None, None), (None, None, None, None, None)]
