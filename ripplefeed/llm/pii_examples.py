"""Synthetic labelled lines for training the CRF when a corpus has no span labels of its own.

All values are randomly generated; none comes from a real person or account. Each line mixes a few PII entities and hard
negatives, such as dates, versions and checksums, with filler words.
"""

import random
import re
import string

from ripplefeed.llm.pii_features import SECRET_CUES, STREET_WORDS
from ripplefeed.llm.pii_patterns import Span, passes_luhn

# Placeholders for the formats below. Each is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "^": string.ascii_uppercase + "234567",
    "`": string.ascii_uppercase,
    "~": string.ascii_letters + string.digits,
}
PHONE_FORMATS = (
    "+1 (###) ###-####",
    "+## ### #######",
    "+## # ## ## ## ##",
    "(###) ###-####",
    "###-###-####",
)
IPV6_FORMATS = ("2001:db8::%%%%:%%%", "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%")
KEY_FORMATS = (
    "AKIA" + "^" * 16,
    "ASIA" + "`" * 16,
    "AIza" + "~" * 35,
    "ghp_" + "~" * 36,
    "sk_live_" + "~" * 24,
)
ASSIGNMENT_TEMPLATES = (
    "{cue}=[]",
    "{cue} = []",
    '{cue} = "[]"',
    '{cue}="[]"',
    "{cue}: []",
    '"{cue}": "[]"',
    "{cue} is []",
)
NAME_TEMPLATES = (
    *(
        f"{title} []"
        for title in "Mr. Mrs. Ms. Dr. Prof. Mr Dr Herr Frau Mme Sr. Sra. Dear".split()
    ),
    "my name is []",
    "Name: []",
)
HARD_NEGATIVE_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#####",
        "#.#",
        "#.##.#",
        "version #",
        "Version #.0",
        "##:##",
        "##:##:##",
    ),
    *(
        "20##-0#-1#",
        "1#/0#/20##",
        "$#,###.##",
        "order ########",
        "ISBN 978-#-###-#####-#",
        "3##.4##.#.##",
        "####-####",
    ),
    *(
        "commit " + "%" * 40,
        "checksum " + "%" * 32,
        "%" * 8,
        "~" * 10,
        "###-###",
        "@home",
        "## Red Pears",
        "#th Place",
    ),
    *(
        "password is required",
        "the secret of",
        "a token for",
        "password reset",
        "secret Garden",
        "token 1",
        "##### ##",
    ),
    *(
        "name of",
        "name is not",
        "Dear all",
        "dear me",
        "5 ms later",
        "name. The",
        "# miles down the road",
        "ASIAN",
    ),
    *(
        "```#",
        "``####",
        "````##",
        "`#`#`#",
        "^" * 12,
        "9##.###.#.#",
        "##.#.7##.###",
        "#.##.#####.#",
        "#" * 13,
    ),
    *(
        "{word}#",
        "{word}##",
        "x#",
        "v#",
        "u####",
        "x%%",
        "#e-##",
        "{word}_#",
        "{word}={word}#",
        "# of the {Word}",
    ),
    *(
        'name" | {Word}',
        "name). {Word}",
        "name. {Word}",
        'the token "{Word}"',
        "# {word} {word} {Word}",
    ),
    *(" ".join(["#" * digits] * 12) for digits in (2, 3, 4, 4, 5, 5)),
)
COMMON_WORDS = "the of and to in is for with at from on call see der die und le la et el que de".split()


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` lines with their PII spans. The output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    return [generator.line() for _ in range(count)]


class _ExampleGenerator(random.Random):
    """Random example generator. Each PII kind has a method returning a value and a template with a [] placeholder."""

    def line(self) -> tuple[str, list[Span]]:
        generators = (
            self.email,
            self.ip,
            self.card,
            self.phone,
            self.national_id,
            self.iban,
            self.address,
            self.name,
        )
        text, spans = self.filler(), []
        for _ in range(self.randint(1, 2)):
            if self.random() < 0.5:
                text += self.look_alike()
            else:
                generate = self.choice(
                    [*generators, self.name, self.secret, self.secret, self.secret]
                )
                value, template = generate()
                start = len(text) + template.index("[]")
                spans.append(Span(generate.__name__, start, start + len(value)))
                text += template.replace("[]", value)
            if self.random() < 0.25 and text[-1].isdigit():
                text += " "
            else:
                text += (
                    self.choice([" ", " ", ", ", ". "])
                    + self.word()
                    + " "
                    + self.filler()
                )
        return (
            text[: spans[-1].end] if spans and self.random() < 0.15 else text
        ), spans

    def look_alike(self) -> str:
        value = self.fill(self.choice(HARD_NEGATIVE_FORMATS)).format(
            word=self.word(), Word=self.proper(1)
        )
        return self.choice(["{}", "{}", "{}", '"{}"', "({})", "*{}*"]).format(value)

    def email(self) -> tuple[str, str]:
        local_part = self.choice(
            [
                self.word(),
                f"{self.word()}.{self.word()}",
                self.word() + self.fill("_##"),
            ]
        )
        return (
            f"{local_part}@{self.word()}.{self.choice(['example', 'example.org', 'test'])}",
            "[]",
        )

    def ip(self) -> tuple[str, str]:
        ipv4 = ".".join(str(self.randrange(256)) for _ in range(4))
        return self.choice([ipv4, self.fill(self.choice(IPV6_FORMATS))]), "[]"

    def card(self) -> tuple[str, str]:
        payload = self.fill(
            self.choice(["4" + "#" * 14, "5" + "#" * 14, "37" + "#" * 12])
        )
        digits = next(
            payload + check_digit
            for check_digit in string.digits
            if passes_luhn(payload + check_digit)
        )
        return self.choice(["", " ", "-"]).join(re.findall(".{1,4}", digits)), "[]"

    def phone(self) -> tuple[str, str]:
        return self.fill(self.choice(PHONE_FORMATS)), self.choice(
            ["[]", "[]", "phone: []", "tel. []"]
        )

    def national_id(self) -> tuple[str, str]:
        return self.fill("###-##-####"), self.choice(["[]", "SSN []"])

    def iban(self) -> tuple[str, str]:
        country, account_length = self.choice(
            [("DE", 18), ("ES", 20), ("FR", 23), ("AT", 16)]
        )
        account = self.fill("#" * account_length)
        check_digits = (
            98
            - int(account + "".join(str(int(letter, 36)) for letter in country) + "00")
            % 97
        )
        return (
            self.choice(["", " "]).join(
                re.findall(".{1,4}", f"{country}{check_digits:02d}{account}")
            ),
            "[]",
        )

    def address(self) -> tuple[str, str]:
        return (
            f"{self.randint(1, 10 ** self.randint(1, 4))} {self.proper(2)} {self.choice(STREET_WORDS).title()}",
            "[]",
        )

    def name(self) -> tuple[str, str]:
        return self.proper(3), self.choice(NAME_TEMPLATES)

    def secret(self) -> tuple[str, str]:
        if self.random() < 0.25:
            return self.fill(self.choice(KEY_FORMATS)), "[]"
        cue = self.choice(["", "", "db_", "auth_"]) + self.choice(SECRET_CUES)
        template = self.choice([*ASSIGNMENT_TEMPLATES, "Bearer []"]).format(
            cue=self.choice([cue, cue, cue.upper()])
        )
        values = [
            self.fill("#" + self.choice("%~") * self.randint(8, 48)),
            self.word() + self.fill("##"),
        ]
        if "=" in template:
            values += [
                self.choice(
                    [self.word() + self.word(), self.fill("#" * self.randint(6, 20))]
                )
            ]
        return self.choice(values), template

    def fill(self, pattern: str) -> str:
        return "".join(self.choice(ALPHABETS.get(char, char)) for char in pattern)

    def word(self) -> str:
        syllables = (
            self.choice("bcdfghklmnprstvw") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )
        return self.choice(COMMON_WORDS) if self.random() < 0.3 else "".join(syllables)

    def proper(self, max_words: int) -> str:
        return " ".join(self.word().title() for _ in range(self.randint(1, max_words)))

    def filler(self) -> str:
        casings = self.choices(
            [str.lower, str.title, str.upper], [8, 2, 1], k=self.randint(0, 8)
        )
        return "".join(
            casing(self.word()) + self.choice([" "] * 6 + [", ", ". "])
            for casing in casings
        )
