"""Generate PII training data for an unlabelled corpus by injecting synthetic values into its text.

The synthetic values cover more formats than the regex patterns do. Non-PII numbers, dates and URLs
are also injected, without labels, as negative examples for the tagger.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.pii_patterns import pattern_spans
from quayside.llm.tagger import Span
from quayside.session import create_small_df

LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"
EXCERPT_CHARS = 400
OVERSAMPLING_FACTOR = 2
PLAIN_TEXT = (
    "The Minutes of the meeting are in the usual place, and anyone may read them."
)

# Template syntax: "#" is a digit, <w> and <W> are words, and any other <...> is a key of
# PLACEHOLDER_GENERATORS. The outermost square brackets mark the labelled span.
PII_TEMPLATES = {
    "email": (
        "[<w>@<w>.<tld>]",
        "[<w>.<w>@<w>.<w>.<tld>]",
        "[<w>.##@<w>#.<w>.<tld>]",
        "[<W>_<w>##@<w>-<w>.<tld>]",
        "[<w>+<w>@<w>.<tld>]",
        "[<w>(at)<w>(dot)<tld>]",
        "[<w>.<w> (at) <w> (dot) <tld>]",
        "[<w> [at] <w> [dot] <tld>]",
    ),
    "ip": (
        "[<octet>.<octet>.<octet>.<octet>]",
        "[<octet>.<octet>.<octet>.<octet>]:####",
        "[<x4>:<x4>:<x4>::<x4>:<x4>]",
        "[<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>]",
    ),
    "card": (
        "[################]",
        "[#### #### #### ####]",
        "[####-####-####-####]",
        "[#### ###### #####]",
    ),
    "phone": (
        "[+# (###) ###-####]",
        "[+## ### #######]",
        "[+## # ## ## ## ##]",
        "[+###########]",
        "[(###) ###-####]",
        "[###-###-####]",
        "[###.###.####]",
        "[0# ## ## ## ##]",
    ),
    "account": (
        "[###-##-####]",
        "[<A><A>## #### #### #### #### ##]",
        "[<A><A>####################]",
    ),
    "secret": (
        '<key> = "[<hex>]"',
        "<key>=[<token>]",
        "<key>: [<hex>]",
        "<key>: '[<token>]'",
        "Bearer [<token>]",
    ),
    None: (
        *(
            "#",
            "##",
            "###",
            "####",
            "#####",
            "#######",
            "#.#",
            "#.#.#",
            "v#.##.#",
            "##%",
            "(####)",
        ),
        *(
            "20##-##-##",
            "##.##.20##",
            "##/##/19##",
            "##:##",
            "##:##:##",
            "19##-20##",
            "###-###",
        ),
        *(
            "$#,###.##",
            "##.## €",
            "#,###,###",
            "<A><A>-<A><A> #.#",
            "<W> #.#.",
            "<w>-<w>",
            "<w>#",
        ),
        *(
            "https://<w>.<tld>/<w>/####",
            "www.<w>.<tld>",
            "<w>.<w>",
            '<w> = "<w>"',
            "<w>_<w>()",
        ),
        *(
            "<W> <W>",
            "(<w>)",
            "<w>: <w>",
            "<w>@",
            "<w><w><w><w>",
            "<w>'s",
            "<A><A><A><A>",
        ),
        *(
            "<sign>",
            "<run>",
            "<letters>",
            "<A><letters> <letters>",
            "<letters><letters><letters>",
        ),
    ),
}
PLACEHOLDER_GENERATORS = {
    "tld": lambda rng: rng.choice(["com", "org", "net", "de", "fr", "io", "co.uk"]),
    "key": lambda rng: rng.choice(
        ["token", "api_key", "secret", "password", "TOKEN", "key"]
    ),
    "octet": lambda rng: str(rng.randrange(rng.choice([10, 256, 256]))),
    "A": lambda rng: rng.choice(string.ascii_uppercase),
    "x4": lambda rng: f"{rng.getrandbits(16):x}",
    "hex": lambda rng: format(
        rng.getrandbits(rng.choice([128, 160])), rng.choice("xxxX")
    ),
    "token": lambda rng: "".join(
        rng.choices(string.ascii_letters + 2 * string.digits, k=28)
    ),
    "letters": lambda rng: "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 14))
    ),
    "run": lambda rng: rng.choice(string.ascii_letters) * rng.randint(5, 150),
    "sign": lambda rng: rng.choice(string.punctuation) * rng.randint(1, 4),
}


def generate_synthetic_labels(
    docs: DataFrame, n_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate `n_rows` labelled examples from up to `n_rows` documents, one excerpt from each."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    start = F.pmod(
        sample_hash, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))
    ).cast("int")
    excerpt = F.substring("text", start + 1, F.lit(EXCERPT_CHARS))
    # Prefilter by hash so that each partition does not send its own top `n_rows`.
    is_candidate = sample_hash < 2.0**64 * (
        OVERSAMPLING_FACTOR * n_rows / max(docs.count(), 1) - 0.5
    )
    candidates_df = docs.filter(is_candidate & (F.col("text") != ""))
    sampled_df = candidates_df.select(
        sample_hash.alias("draw"), excerpt.alias("excerpt")
    )
    excerpts = [
        row.excerpt
        for row in sampled_df.orderBy("draw", "excerpt").limit(n_rows).collect()
    ]
    rng = random.Random(seed)
    rows = [
        _generate_example(rng.choice(excerpts or [PLAIN_TEXT]), rng)
        for _ in range(n_rows)
    ]
    return create_small_df(docs.sparkSession, rows, LABELLED_SCHEMA)


def _generate_example(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Label an excerpt with its pattern matches, or inject synthetic values if it has none."""
    if spans := pattern_spans(excerpt):
        return excerpt, spans
    words = re.findall("[a-z]{2,12}", f"{excerpt} {PLAIN_TEXT}".lower())

    def fill_placeholder(match: re.Match) -> str:
        if match[1] in ("w", "W"):
            return rng.choice(words) if match[1] == "w" else rng.choice(words).title()
        return (
            PLACEHOLDER_GENERATORS[match[1]](rng)
            if match[1]
            else rng.choice(string.digits)
        )

    text = ""
    # Long numbers in the corpus may be PII, so strip them to keep them out of negative examples.
    for word in re.findall(r"\S+\s*", re.sub(r"\w*[0-9]\w{8,}", "", excerpt)):
        if rng.random() < 0.16:
            kind = (
                None
                if rng.random() < 0.6
                else rng.choice([kind for kind in PII_TEMPLATES if kind])
            )
            value = re.sub(
                r"#|<(\w+)>", fill_placeholder, rng.choice(PII_TEMPLATES[kind])
            )
            prefix, suffix = rng.choice(
                [("", " ")] * 5 + [("", ", "), ("", ".\n"), ("(", ") ")]
            )
            if kind:
                start = value.index("[")
                end = value.rindex("]")
                offset = len(text + prefix)
                spans.append((offset + start, offset + end - 1, kind))
                value = value[:start] + value[start + 1 : end] + value[end + 1 :]
            text += prefix + value + suffix
        text += word
    return text, spans
