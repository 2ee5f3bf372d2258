"""Replaces personal data with keyed surrogates of the same kind and format.

Each entity is read as a number among all entities of its format and mapped by
a keyed permutation without fixed points. Different entities therefore keep
different surrogates, and every mention of one entity, however it is
punctuated or capitalised, gets the same one, without a shared table. A pass
over all entities checks this before any text is rewritten.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import configure, source_path

# Common given names by script and gender; no name stands in two lists.
NAMES = {
    "latin female": """
        Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alina Allison Amanda Amber Amelia Amy Ana Andrea Angela Angelica
        Anita Anja Ann Anna Anne Annette Annika Antonia Ashley Astrid Audrey Ayşe Barbara Beata Beatrice Beatriz Bernadette Beth Betty Beverly Birgit
        Brenda Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Caroline Carolyn Catherine Cecilia Charlotte Cheryl Chiara Chloe Chloé
        Christina Christine Cindy Claire Clara Claudia Colette Cristina Cynthia Céline Daniela Danielle Deborah Debra Denise Diana Diane Donna Dorothy
        Edith Eileen Eleanor Elena Elisabeth Elise Elizabeth Ella Ellen Elsa Emilia Emily Emma Erica Erika Esther Eva Evelyn Fatima Federica Fiona
        Florence Frances Francesca Franziska Françoise Gabriela Gabriele Gertrud Gisela Giulia Gloria Greta Hannah Heather Heidi Helen Helena Helga
        Hilda Hélène Ida Ines Ingrid Irene Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jasmine Jean Jeanne Jennifer Jessica Joan Joanna
        Johanna Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Karen Karin Katarzyna Kate Katharina Katherine Kathleen
        Kathryn Katja Kelly Kimberly Kirsten Klara Kristina Lara Laura Lauren Lea Leila Lena Leonie Lidia Linda Lisa Lucia Lucie Lucy Lucía Luisa
        Lydia Léa Madeleine Madison Magdalena Manon Margaret Margarita Maria Marie Marina Marion Marlene Marta Martha Martina Mary María Mathilde
        Megan Melanie Melissa Mia Michelle Monica Monika Mónica Nadia Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia
        Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Rita Roberta Rosa Rosemary Ruth Sabine Samantha Sandra Sara Sarah Sharon
        Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stella Stephanie Susan Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tanja
        Tatiana Teresa Theresa Tina Ursula Ute Valentina Valeria Valérie Vanessa Vera Veronica Verónica Virginia Yolanda Yvonne Zoe Zoé Zuzana
    """.split(),
    "latin male": """
        Aaron Abdul Abraham Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Alfredo Ali Anders
        Andreas Andrew Andrzej André Andrés Angelo Anthony Antoine Anton Antonio Armando Arnold Arthur Arturo Axel Benjamin Bernard Bernd Björn Boris
        Bradley Brandon Brian Bruce Bruno Bryan Carl Carlos Charles Christian Christoph Christopher Claude Craig César Damian Daniel Darren David
        Dennis Derek Diego Dieter Dirk Dmitri Dominic Donald Douglas Dylan Edgar Eduardo Edward Edwin Emil Emilio Emmanuel Enrique Eric Erik Ernest
        Ernst Ethan Eugene Fabian Felipe Felix Fernando Florian Francesco Francis Francisco Franck Franz François Frederick Friedrich Gabriel Gary
        Geoffrey Georg George Gerald Gerard Gerhard Giorgio Giovanni Giuseppe Gordon Gregory Guillaume Guillermo Gustav Günter Hans Harald Harold
        Harry Hassan Hector Heinrich Heinz Helmut Henri Henry Herbert Hermann Howard Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob Jacques Jakob
        James Jamie Jan Jason Javier Jeffrey Jens Jeremy Jerry Jesse Jesús Joachim Joaquín Joe Johann Johannes John Jonas Jonathan Jorge Joseph Joshua
        José Juan Julian Julien Julio Justin Jérôme Jürgen Karl Keith Kenneth Kevin Klaus Krzysztof Kurt Kyle Lars Laurent Lawrence Leon Leonard
        Leonardo Lewis Liam Logan Lorenzo Louis Luc Luca Lucas Ludwig Luis Lukas Luke Manfred Manuel Marc Marcel Marco Marcus Mario Mark Markus Martin
        Mateo Mathieu Matteo Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mohamed Mohammed Muhammad Mustafa Nathan Nathaniel Nicholas
        Nicolas Niels Nikolaus Noah Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick Paul Pavel Pedro Peter Philip Philippe Pierre Piotr Rafael
        Ralf Ralph Ramón Raphael Raymond Raúl René Ricardo Richard Robert Roberto Rodrigo Roger Roland Ronald Rudolf Russell Ryan Samuel Santiago
        Scott Sean Sebastian Sergio Simon Stanley Stefan Stephen Steve Steven Stuart Sven Sébastien Terry Theodore Thierry Thomas Tim Timothy Tobias
        Todd Tom Tomasz Tomás Tyler Uwe Victor Vincent Vladimir Walter Werner Wilhelm William Wolfgang Xavier Yusuf Yves Zachary Álvaro Étienne
    """.split(),
    "cyrillic female": """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Диана Екатерина Елена Елизавета Жанна Зинаида Инна
        Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара
        Татьяна Ульяна Юлия Яна
    """.split(),
    "cyrillic male": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артем Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав
        Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел
        Петр Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Федор Фёдор Юрий Ярослав
    """.split(),
    "greek female": """
        Άννα Αγγελική Αικατερίνη Αλεξάνδρα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα
    """.split(),
    "greek male": """
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλειος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ιωάννης Κωνσταντίνος Κώστας Μιχάλης Νίκος
        Νικόλαος Πέτρος Παναγιώτης Σπύρος Χρήστος
    """.split(),
}
GROUP = {name: (names, i) for names in NAMES.values() for i, name in enumerate(names)}
# Letters that stand for one another: vowels and consonants of each script.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
HEX = ["0123456789", "abcdef"]

GAP = r"[^\w\n,;:]{1,6}"
# A digit of a phone number, with what may stand before it; an IP address, a date or a long number is no part of it.
DIGIT = r"(?:(?:[^\S\n]|[().\u2010-\u2013/-]){1,3}(?!(?<=\s)(?:\d{1,3}\.){3}\d|\d{4}-\d\d-\d\d|\d{13}))?\d"
# Numbers with a country prefix: those of fixed length first, then any of 9 to 13 digits.
ABROAD = rf"(?<![\w+])(?:\+|00(?!\d{{11}}))(?:[17](?:{DIGIT}){{10}}|(?:3[1-4]|4[18]|61)(?:{DIGIT}){{9}}|44(?: ?\(0\))?(?:{DIGIT}){{10}}|[1-9]\d(?: ?\(0\))?(?:{DIGIT}){{7,11}})(?!\w)"
# Numbers without one: 9 to 11 digits after a trunk 0 that are no date, and the North American and Russian groupings.
AT_HOME = (
    rf"(?<![\w.,+-])(?!\d\d?(?:\.\d\d?\.\d{{2,4}}(?!\.?\d)|/\d\d?/\d{{2,4}}(?!/?\d)|-\d\d?-\d{{2,4}}(?!-?\d)))\(?0[1-9](?:{DIGIT}){{7,9}}(?![\w]|[.,]\d)"
    r"|(?<!\w)(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)8[ -]?\(?\d{3}\)?[ -]\d{3}[ -]\d\d[ -]\d\d(?!\w)"
)
PATTERNS = {
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "phone": "|".join([ABROAD, rf"(?<!\w)\+\d{{1,3}}{GAP}\d{{2,4}}(?:{GAP}\d{{3,4}}){{2}}(?!\w)", AT_HOME]),
    "id number": r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "secret": r"(?<!\w)(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{32,64}(?!\w)",
}
DIGITS = re.compile("|".join(f"(?P<{k.replace(' ', '_')}>{p})" for k, p in PATTERNS.items()))
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}(?!\w)")
UPPER, LOWER = ("".join(c for c in map(chr, range(0x41, 0x530)) if kind(c)) for kind in (str.isupper, str.islower))
PARTICLE = "van|von|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|zu|bin|al|el"
PREFIX = "Mc|Mac|Fitz|De|Di|La|Le|Van|[OD]['\u2019]"
GIVEN = re.compile(rf"(?<!\w)[{UPPER}][{LOWER}]+(?=[ -][{UPPER}{LOWER}])")
PART = rf"(?:{PREFIX})?[{UPPER}][{LOWER}]+"
# Further given names or initials, then a surname, which may have particles, prefixes and hyphens.
FAMILY = re.compile(rf"(?:-[{UPPER}][{LOWER}]+)? (?:[{UPPER}]\.? ){{0,2}}(?:(?:{PARTICLE}) ){{0,3}}{PART}(?:-{PART})*(?!\w)")
KEPT = re.compile(rf"(?<!\w)(?:(?:{PARTICLE})(?= )|(?:{PREFIX})(?=[{UPPER}]))")


def people(text: str) -> Iterator[tuple[int, int]]:
    """Spans of a known given name and what follows it up to the end of the surname."""
    end = 0
    for m in GIVEN.finditer(text):
        if m.start() >= end and m[0] in GROUP and (rest := FAMILY.match(text, m.end())):
            while rest[0].rpartition(" ")[2] in GROUP and (more := FAMILY.match(text, rest.end())):
                rest = more  # a second given name
            end = rest.end()
            yield m.start(), end


def _mixed(key: bytes, label: str, size: int, value: int, back: bool) -> int:
    """A keyed permutation of 0 .. size - 1, or its inverse: four Feistel rounds, walked until inside."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for r in (3, 2, 1, 0) if back else (0, 1, 2, 3):
            known = left if back else right
            digest = int.from_bytes(blake2b(f"{label}|{size}|{r}|{known}".encode(), key=key, digest_size=64).digest())
            left, right = (right ^ digest & mask, left) if back else (right, left ^ digest & mask)
        value = left << half | right
        if value < size:
            return value


def moved(key: bytes, label: str, size: int, value: int) -> int:
    """A keyed permutation of 0 .. size - 1 that leaves no value in place if there are two or more."""
    return _mixed(key, label, size, (_mixed(key, label, size, value, False) + 1) % size, True)


def _respelt(key: bytes, label: str, text: str, classes: list[str]) -> str:
    """Each letter or digit becomes one of its class; case and all else stay."""
    lower = text.lower() if len(text.lower()) == len(text) else text
    own = [next((c for c in classes if ch in c), None) for ch in lower]
    shape = "".join(ch if c is None else str(classes.index(c)) + "." for ch, c in zip(lower, own))
    value, size = 0, 1
    for ch, c in zip(lower, own):
        if c:
            value, size = value * len(c) + c.index(ch), size * len(c)
    value, out = moved(key, f"{label}|{shape}", size, value), []
    for ch, c in zip(reversed(text), reversed(own)):
        if c:
            value, i = divmod(value, len(c))
            ch = c[i].upper() if ch.isupper() else c[i]
        out.append(ch)
    return "".join(reversed(out))


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _redigited(key: bytes, kind: str, text: str) -> tuple[str, str]:
    """(digits, text with other digits in the same places); card numbers keep a valid or invalid check digit."""
    digits = "".join(c for c in text if c.isdigit())
    new, keep = int(digits), _luhn(digits)
    while True:
        new = moved(key, f"{kind}|{len(digits)}", 10 ** len(digits), new)
        if kind != "card" or _luhn(f"{new:0{len(digits)}}") == keep:
            break
    fresh = iter(f"{new:0{len(digits)}}")
    return digits, "".join(next(fresh) if c.isdigit() else c for c in text)


def surrogate(key: bytes, kind: str, text: str) -> tuple[str, str]:
    """(the entity without its formatting, the replacement of this mention)."""
    if kind == "ip":
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return _redigited(key, "dotted", text)
        address = ipaddress.IPv4Address(bytes(octets))
        new = int(address)
        while True:
            new = moved(key, kind, 1 << 32, new)
            if ipaddress.IPv4Address(new).is_global == address.is_global:
                return str(address), str(ipaddress.IPv4Address(new))
    if kind == "email":
        name, _, last = text.rpartition(".")
        return text.lower(), f"{_respelt(key, f'{kind}|{last.lower()}', name, CLASSES)}.{last}"
    if kind == "secret":
        return text.lower(), _respelt(key, kind, text, HEX)
    if kind == "person":
        first = GIVEN.match(text)[0]
        names, i = GROUP[first]
        family = text[len(first) :]
        kept = iter(KEPT.findall(family))
        # Word by word, so that a surname keeps its surrogate with and without initials or further given names.
        respelt = re.sub(r"[^ -]+", lambda m: _respelt(key, kind, m[0], CLASSES), KEPT.sub("\0", family))
        return text, names[moved(key, names[0], len(names), i)] + "".join(next(kept) if c == "\0" else c for c in respelt)
    return _redigited(key, kind, text)


def entities(text: str | None) -> list[tuple[int, int, str]]:
    """(begin, end, kind) of the personal data in a text, in order, without overlaps."""
    if not text:
        return []
    found = [(m.start(), m.end(), m.lastgroup.replace("_", " ")) for m in DIGITS.finditer(text)] if HAS_DIGIT.search(text) else []
    if "@" in text:
        found += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)]
    found += [(*span, "person") for span in people(text)]
    kept: list[tuple[int, int, str]] = []
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


HAS_DIGIT = re.compile(r"\d")


def _replacer(key: bytes) -> Callable[[str, str], tuple[str, str]]:
    return lru_cache(100_000)(lambda kind, text: surrogate(key, kind, text))


def collisions(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """(kind, surrogate, entities) wherever different entities of a kind share a surrogate."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        replace = _replacer(key)
        for b in batches:
            rows = {(kind, replace(kind, t[i:j])[0]) for t in b["text"] for i, j, kind in entities(t)}
            yield pd.DataFrame([(kind, entity, surrogate_of(replace, kind, entity)) for kind, entity in rows], columns=["kind", "entity", "surrogate"])

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(run, "kind string, entity string, surrogate string")
    return found.distinct().groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1")


def surrogate_of(replace: Callable[[str, str], tuple[str, str]], kind: str, entity: str) -> str:
    """The replacement of an entity written without formatting."""
    return replace(kind, entity)[1]


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data replaced in the text, and the replacements listed in ``entities``.

    Each list element has the kind, the span in the old text and the surrogate.
    Null texts stay null with an empty list; all other columns stay, but for one
    named entities. Fails if two entities of a kind would share a surrogate.
    """
    if clash := collisions(docs, key, text_col).first():
        raise ValueError(f"two entities share a surrogate of kind {clash.kind}; use another key")

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        replace = _replacer(key)
        for series in texts:
            new, lists = [], []
            for text in series:
                at, parts, spans = 0, [], []
                for i, j, kind in entities(text):
                    fresh = replace(kind, text[i:j])[1]
                    parts += [text[at:i], fresh]
                    spans.append({"kind": kind, "begin": i, "end": j, "surrogate": fresh})
                    at = j
                new.append("".join(parts) + text[at:] if parts else text)
                lists.append(spans)
            yield pd.DataFrame({"text": pd.Series(new, dtype=object), "entities": lists})

    rewrite = F.pandas_udf(run, "text string, entities array<struct<kind:string,begin:int,end:int,surrogate:string>>")
    names = [c for c in docs.columns if c != "entities"]
    done = docs.select(*names, rewrite(F.col(text_col)).alias("_done"))
    return done.select(*[F.col("_done.text").alias(c) if c == text_col else F.col(c) for c in names], "_done.entities")


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret in the session setting ``tessera.surrogate.key``; without one, surrogates can be recomputed by anyone."""
    return spark.conf.get("tessera.surrogate.key", "public").encode()[:64]


def documents_with_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    configure(spark)
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    return replace_personal_data(docs.select("doc_id", "text"), surrogate_key(spark))
