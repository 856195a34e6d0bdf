"""Synthetic labelled findings for bootstrapping the secret scanner on an unlabelled corpus.

All values are randomly generated. They imitate the published formats of common credentials and the
most common false positives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from cartloom.llm.secret_candidates import CONTEXT_CHARACTERS

# In a template, {name:low-high} expands to between low and high characters of the named alphabet.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "upper": string.ascii_uppercase,
    "code": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + 2 * string.digits + "!#$%&*",
    "word": string.ascii_lowercase + 3 * "aeiou" + 2 * "nrst",
}
_PLACEHOLDER = re.compile(r"\{(\w+):(\d+)-(\d+)\}")

# Credentials that are recognisable regardless of context.
_KEY_TEMPLATES = (
    "ghp_{alnum:36-36}",
    "github_pat_{alnum:22-22}_{alnum:59-59}",
    "glpat-{urlsafe:20-20}",
    "xoxb-{digit:10-13}-{digit:10-13}-{alnum:24-24}",
    "sk_live_{alnum:24-34}",
    "sk-{alnum:32-48}",
    "AIza{urlsafe:35-35}",
    "ASIA{code:16-16}",
    "eyJ{urlsafe:17-33}.eyJ{urlsafe:30-90}.{urlsafe:43-43}",
    "{base64:40-64}",
    "{base64:22-42}==",
    "{alnum:24-48}",
    "{HEX:32-64}",
)
# Values that count as credentials only after a sensitive name such as "pwd".
_PASSWORD_TEMPLATES = (
    "{typed:8-20}",
    "{alnum:10-24}",
    "{hex:12-22}",
    "{upper:1-1}{word:4-8}{digit:2-4}!",
    "{word:5-9}{digit:1-4}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
)
_NON_SECRET_TEMPLATES = (
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "{digit:1-3}.{digit:1-3}.{digit:1-3}.{digit:1-3}",
    "{digit:3-3}-{digit:3-3}-{digit:4-4}",
    "+{digit:10-13}",
    "{digit:6-19}",
    "20{digit:2-2}-{digit:2-2}-{digit:2-2}",
    "20{digit:2-2}-{digit:2-2}-{digit:2-2}T{digit:2-2}",
    "{word:3-8}-{digit:1-2}.{digit:1-2}.{digit:1-3}",
    "{word:2-9}.{digit:1-4}",
    "{word:3-8}{digit:1-2}.{word:4-9}.com",
    "//www.{word:4-10}.org/{word:3-9}/{digit:1-6}",
    "/{word:3-6}/{word:3-9}/{word:3-9}_{digit:1-4}.{word:2-4}",
    "{word:2-8}{upper:1-1}{word:3-8}{upper:1-1}{word:2-9}",
    "{upper:1-1}{word:3-9}{upper:1-1}{word:3-9}{upper:1-1}{word:3-9}{digit:0-2}",
    "{word:3-9}_{word:3-9}_{digit:0-2}",
    "{upper:3-8}_{upper:3-8}{digit:0-1}",
    "{upper:2-4}-{digit:4-9}",
    "{upper:0-1}{word:6-24}",
)
# Context templates, where "[]" marks the position of the value.
_SECRET_CONTEXTS = (
    "pwd=[]",
    "pass: []",
    'passphrase = "[]"',
    "DB_PASS=[]\n",
    "export {upper:3-8}_KEY=[]\n",
    "{word:3-8}_secret_access_key = []\n",
    '"private_key": "[]",',
    "auth: '[]'",
    "credential=[]",
    "Authorization: Bearer []\n",
    "X-Api-Key: []\n",
    "{word:4-8}://{word:3-8}:[]@{word:4-9}.com",
)
_NEUTRAL_CONTEXTS = (
    "[]",
    "[].",
    "([])",
    "{word:3-9}: []",
    '{word:3-9} = "[]"',
    "{word:3-9}=[]\n",
    '"{word:3-9}_id": "[]",',
)


def generate_synthetic_findings(
    n_findings: int, seed: int
) -> Iterator[tuple[str, str, str, int]]:
    """Yield (``before``, ``value``, ``after``, ``label``) rows, about half of which are secrets."""
    rng = random.Random(seed)
    scenarios = (
        (_KEY_TEMPLATES, _NEUTRAL_CONTEXTS, 1),
        (_KEY_TEMPLATES + 3 * _PASSWORD_TEMPLATES, _SECRET_CONTEXTS, 1),
        (_NON_SECRET_TEMPLATES, _NEUTRAL_CONTEXTS, 0),
        (
            _NON_SECRET_TEMPLATES,
            (*_NEUTRAL_CONTEXTS, "[]@{word:4-9}.com", "{word:3-8}@[]", "https:[]"),
            0,
        ),
    )

    def render_template(template: str) -> str:
        return _PLACEHOLDER.sub(expand_placeholder, template)

    def expand_placeholder(match: re.Match[str]) -> str:
        length = rng.randint(int(match[2]), int(match[3]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    def generate_filler_text() -> str:
        words = [
            render_template("{word:1-9}") for _ in range(rng.choice([0, 1, 6, 6, 6]))
        ]
        word_formats = ("{} ", "{} ", "{} ", "{}, ", "{}. ", "{}.\n", "T{} ", "{}é ")
        return "".join(rng.choice(word_formats).format(word) for word in words)

    for _ in range(n_findings):
        value_templates, context_templates, label = rng.choice(scenarios)
        before, after = render_template(rng.choice(context_templates)).split("[]")
        before = generate_filler_text() + before
        after = f"{after} {generate_filler_text()}".rstrip(" ")
        value = render_template(rng.choice(value_templates))
        yield before[-CONTEXT_CHARACTERS:], value, after[:CONTEXT_CHARACTERS], label
