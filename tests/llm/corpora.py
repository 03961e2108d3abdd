"""Small test corpora. All text is synthetic."""

from random import Random

# Intermediate and output column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMNS = "row kept size draw copies counts cleaned delivery document fingerprint start hash spans _salt col".split()
EDGE_CASE_SCHEMA = ", ".join(
    [
        "doc_id long, text string, lang string, source string, n_chars long",
        *[f"{name} string" for name in CONFLICTING_COLUMNS],
    ]
)


def generate_text(seed: int, num_words: int, words_per_sentence: int = 10) -> str:
    """Generate sentences of random words. Different seeds produce different sentences."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * ((index + 1) % words_per_sentence == 0)
        for index, word in enumerate(words)
    )


LONG_TEXT = generate_text(1, 60_000)
# The expected text for each ID after deduplication. Of the two rows with ID 9, the one that sorts first is kept.
EDGE_CASE_TEXTS = {
    -5: generate_text(2, 60),
    0: None,
    1: "",
    2: " \t\n\r\x0b\x0c",
    3: "12 345 !?",
    4: LONG_TEXT,
    5: "x" * 30_000,
    6: "É 🙂 世界\u00a0ΟΔΟΣ\x00 " * 30,
    7: generate_text(2, 60),
    8: generate_text(3, 40),
    9: "a " + generate_text(4, 40),
    2**62: generate_text(5, 30),
}
UNNAMED_TEXT = generate_text(6, 40)
SECOND_DELIVERY = "b " + generate_text(7, 40)
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (8, EDGE_CASE_TEXTS[8]),
    (9, SECOND_DELIVERY),
    (None, UNNAMED_TEXT),
]
