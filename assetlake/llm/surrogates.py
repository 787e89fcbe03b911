"""Personal data and secrets replaced by keyed surrogates of the same type and form.

The same entity gets the same surrogate wherever it occurs, and its letters' case, its signs and its number of
digits stay. Names are found by titles, greetings, introductions and labels before them, by a mail address in
angle brackets after them, or as a common given name and a family name. Given names, titles and some greetings
tell the gender; surrogates keep gender and script, and later mentions of a name in the text follow it. Given and
family names are entities of their own. What has neither letters nor digits, as masked passwords, is no entity.

A surrogate is drawn from a hash of the secret key, the entity and a number of tries. Surrogates must differ
from each other and from all entities that occur; both are checked over the whole corpus by shuffles on the
surrogates, and of those that clash all but one draw again. Only entities that needed more than one try are
looked up when texts are rewritten; all others follow from the key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import keep
from .words import pieces

#: Titles that come before a name, by the gender that they tell.
TITLES = {
    "m": "Mr Mister Herr Monsieur Señor Sr Don Sir Господин г-н".split(),
    "f": "Mrs Ms Miss Frau Mme Madame Mlle Señora Sra Señorita Doña Lady Госпожа г-жа".split(),
    "x": "Dr Prof Professor Доктор".split(),
}
#: Greetings before a name, likewise.
GREETINGS = {
    "m": "Lieber Cher Querido Estimado Дорогой Уважаемый".split(),
    "f": "Liebe Chère Querida Estimada Дорогая Уважаемая".split(),
    "x": "Dear Hello Hi Hallo Bonjour Hola".split(),
}
GENDER = {word: gender for words in (TITLES, GREETINGS) for gender, some in words.items() for word in some}
#: Common given names, likewise; a capitalised word after one is taken for the family name.
GIVEN = {
    "m": """John James Robert Michael William David Richard Thomas Charles Daniel Matthew Anthony Mark Paul Steven Andrew Kevin Brian George Edward
        Hans Peter Klaus Jürgen Wolfgang Stefan Andreas Markus Jean Pierre Michel Philippe Nicolas Julien José Juan Carlos Luis Miguel Javier Pedro
        Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай""".split(),
    "f": """Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Emily Michelle Laura Emma Olivia Julia Rachel
        Anna Maria Ursula Monika Petra Sabine Claudia Katharina Marie Nathalie Isabelle Sophie Camille Chloé Carmen Ana Isabel Lucía Elena Sofía
        Мария Елена Ольга Наталья Ирина Татьяна Светлана Анна""".split(),
}
GIVEN_GENDER = {name: gender for gender, names in GIVEN.items() for name in names}
_GIVEN = "|".join(GIVEN_GENDER)
#: Capitalised words that follow greetings and labels but are no names.
NO_NAMES = """Sir Sirs Madam All Team Everyone Everybody Friend Friends Customer Customers Colleague Colleagues Reader Readers World There
    Kunde Kunden Kundin Kollegen Kolleginnen Freund Freunde Leser Leserinnen Welt Gott Grüße Gäste Eltern Mitglieder Zuschauer Client Clients Monde Cliente
    Clientes Amigo Amigos Mundo The Unknown None""".split()
_NAME = r"[A-ZÀ-ÖØ-ÞЀ-Я][a-zß-öø-ÿа-џ]+(?:-[A-ZÀ-ÖØ-ÞЀ-Я][a-zß-öø-ÿа-џ]+)?"
_TITLE = "|".join(x for some in TITLES.values() for x in some)
#: Greetings, introductions and labels before a name.
_CUE = "|".join([
    *(x for some in GREETINGS.values() for x in some),
    "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут",
    "(?:[Nn]ame|[Nn]om|[Nn]ombre|Имя|Contact|Kontakt|Contacto|Author|Auteur|Autor|From|Von|De|[Ss]igned by):",
])
#: Settings with secret values: passwords can be plain words, unquoted keys have a digit.
_PASSWORD = r"(?:[Pp]ass(?:word|wort|wd|phrase)|PASS(?:WORD|WORT|WD|PHRASE)|[Pp]wd|PWD|[Kk]ennwort|[Cc]ontraseña|[Mm]ot de passe|[Пп]ароль)"
_KEY = r"(?:[Kk]ey|KEY|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Cc]redential|CREDENTIAL|[Ss]chlüssel|[Cc]lave)"
_SET = r"(?:s|[_-][0-9A-Za-z_-]{1,20})?[\"']?[ \t]{0,4}(?:=>|:=|[=:])[ \t]{0,4}"
#: How keys of known services begin.
_MARK = r"(?:gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|AIza|[rs]k_(?:live|test)_|sk-|eyJ)"
#: Phone numbers without a country: groups of 3, 3 and 4 digits, pairs, and area codes that begin with 0.
_NATIONAL = (
    r"(?:1[ .-])?(?:\d{3} \d{3} \d{4}|\d{3}\.\d{3}\.\d{4}|\d{3}-\d{3}-\d{4})"
    r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})"
    r"|0[1-9]\d{1,3}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,5}|\d\d(?: \d\d){2,3})"
    r"|[6-9]\d\d(?: \d\d){3}|9\d \d{3} \d\d \d\d|[67]\d\d \d{3} \d{3}"
)
FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?![ .-]?\d)|(?<![\d-])\d{3}-\d{2,3}-\d{4}(?![\d-])"
    rf"|\+\d(?:[ ./()-]{{0,2}}\d){{7,14}}(?!\d)|\(0\d{{1,4}}\) ?\d{{2,8}}(?:[ -]\d{{2,5}}){{0,3}}(?!\d)|(?<![\w/+-])(?<!\d[ .,])(?:{_NATIONAL})(?![\w/-]|[ .,]\d))"
    r"|(?P<number>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d))"
    r"|(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|(?:AKIA|ghp_|sk-)[0-9A-Za-z]{16,64})(?![0-9A-Za-z])|(?<=[=:] \")[^\s\"]{8,}(?=\")"
    rf"|(?<![0-9A-Za-z]){_MARK}[\w.-]{{15,}}\w)"
    rf"|{_PASSWORD}{_SET}[\"']?(?P<secret_word>(?<=\")[^\"\n]{{4,}}(?=\")|(?<=')[^'\n]{{4,}}(?=')|(?<![\"'])[^\s\"'<>,;&]{{6,}})"
    rf"|{_KEY}{_SET}[\"']?(?P<secret_key>(?<=\")[^\s\"]{{6,}}(?=\")|(?<=')[^\s']{{6,}}(?=')|(?<![\"'])(?=[^\s\"'<>()\[\],;&\d]*\d)[^\s\"'<>()\[\],;&]{{8,}})"
    r"|[Bb]earer (?P<secret_bearer>[\w.~+/-]{16,}=*)"
    r"|(?:[Tt]el|[Pp]hone|[Tt][eé]l[eéè][fp]h?one?o?|[Mm]obile?|[Hh]andy|[Ff]ax)(?:\.:|[.:])? ?(?P<phone_named>\d(?:[ ./-]?\d){6,14})(?!\d)"
    rf"|(?:(?<![^\W\d_])(?:(?P<title>{_TITLE})\.?|(?P<cue>{_CUE})(?! (?:{_TITLE}|{'|'.join(NO_NAMES)})(?!\w))) |(?<!\w)(?={_NAME} {_NAME} <[^\s<>@]+@)|(?<!\w)(?=(?:{_GIVEN}) {_NAME}))(?P<first>{_NAME})(?: (?P<last>{_NAME}))?"
)
#: What every text with an entity has; few other texts do.
HINT = rf"@|\d[\d.]|[=:] \"|[0-9A-Fa-f]{{32}}|AKIA|{_MARK}|(?:{_PASSWORD}|{_KEY}){_SET}|[Bb]earer |\d[ /-]\d|(?:{_TITLE})\.? |(?:{_CUE}) |(?:{_GIVEN}) [A-ZÀ-ÖØ-ÞЀ-Я]"
#: Syllables of made-up names, by script.
SYLLABLES = {
    "latin": [a + b for a in "b d f g k l m n p r s t v".split() for b in "a e i o u".split()],
    "cyrillic": [a + b for a in "б в г д к л м н п р с т".split() for b in "а е и о у".split()],
}
ENDINGS = {"latin": {"m": "n", "f": "a", "x": "l"}, "cyrillic": {"m": "н", "f": "а", "x": "л"}}

LETTERS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: The kind of an entity and the form in which it is compared.
Entity = tuple[str, str]


def _drawn(secret: bytes, entity: Entity, tries: int) -> Callable[[int], int]:
    """Numbers below a bound, one after the other, that only the key tells."""
    state = [hashlib.blake2b(f"{entity[0]}\0{entity[1]}\0{tries}".encode(), key=secret).digest(), 0]

    def below(bound: int) -> int:
        if state[1] + 4 > len(state[0]):
            state[:] = hashlib.blake2b(state[0], key=secret).digest(), 0
        state[1] += 4
        return int.from_bytes(state[0][state[1] - 4 : state[1]], "little") % bound

    return below


def _checks(digits: str) -> bool:
    """Whether the last digit is the check digit of payment cards."""
    doubled = [int(x) * (2 if i % 2 else 1) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def surrogate(secret: bytes, entity: Entity, tries: int = 0) -> str:
    """What stands for the entity, in the form in which entities are compared.

    Some forms have few surrogates, as 4-digit passwords, so that all may be taken; more tries make longer ones.
    """
    kind, value = entity
    below = _drawn(secret, entity, tries)
    more = tries // 4
    if kind == "address" and more:
        return ".".join(str(below(254) + 1) for _ in range(4))
    if kind == "address":
        return ".".join(str([below(9) + 1, below(90) + 10, below(154) + 100][len(x) - 1]) for x in value.split("."))
    if kind.startswith("name"):
        _, gender, script = kind.split(":")
        return "".join(SYLLABLES[script][below(len(SYLLABLES[script]))] for _ in range(3 + tries // 8)) + ENDINGS[script][gender]
    if kind == "secret" and re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) and not value.isdigit():
        out = "".join("0123456789abcdef"[below(16)] for _ in range(len(value) + more))
        return out if value == value.lower() else out.upper()
    ending = ""
    if kind == "email":
        local, _, domain = value.partition("@")
        value, ending = f"{local}{'x' * more}@{domain.rpartition('.')[0]}", ".example"
    elif more:
        value += ("0" if value.isdigit() else "x") * more
    out = "".join(str(below(10)) if x.isdigit() else LETTERS[x.isupper()][below(26)] if x.isalpha() else x for x in value) + ending
    if kind == "number" and _checks(value):
        out = next(out[:-1] + x for x in "0123456789" if _checks(out[:-1] + x))
    return out


def _dressed(new: str, old: str, kind: str) -> str:
    """The surrogate with the signs and letter case of the text that it replaces."""
    if kind == "secret":
        return new
    if kind in ("phone", "number"):
        digits = iter(new)
        return "".join(next(digits) if x.isdigit() else x for x in old) + "".join(digits)
    if old.isupper():
        return new.upper()
    return new.capitalize() if kind.startswith("name") else "".join(x.upper() if y.isupper() else x for x, y in zip(new, old, strict=False)) + new[len(old) :]


def _matches(text: str) -> Iterator[re.Match]:
    """Matches of FOUND, which never cross a line, looked for only in lines with a hint."""
    lines, start = text.split("\n"), 0
    for line, hinted in zip(lines, pc.match_substring_regex(pa.array(lines, pa.string()), HINT).to_pylist(), strict=True):
        if hinted:
            yield from FOUND.finditer(text, start, start + len(line))
        start += len(line) + 1


def entities(text: str) -> list[tuple[int, int, Entity]]:
    """Where the text has which entities, in order."""
    found, names = [], {}
    for m in _matches(text):
        if m["first"]:
            gender = GENDER.get(m["title"] or m["cue"], "x")
            for part in ("first", "last"):
                if m[part]:
                    family = part == "last" or not m["last"]
                    script = "cyrillic" if m[part][0] > "Ͽ" else "latin"
                    own = GIVEN_GENDER.get(m[part], gender)
                    names[m[part]] = (f"name:{'x' if family and script == 'latin' else own}:{script}", m[part].lower())
                    found.append((*m.span(part), names[m[part]]))
        else:
            kind, entity = m.lastgroup.partition("_")[0], m[m.lastgroup]
            value = re.sub(r"\D", "", entity) if kind in ("phone", "number") else entity if kind == "secret" else entity.lower()
            if any(map(str.isalnum, value)):
                found.append((*m.span(m.lastgroup), (kind, value)))
    if names:
        taken = {start for start, _, _ in found}
        spans = [(s, e) for s, e, _ in found]
        again = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?![^\W\d_])")
        more = [(*m.span(), names[m[0]]) for m in again.finditer(text) if m.start() not in taken]
        found = sorted(found + [x for x in more if not any(s < x[1] and x[0] < e for s, e in spans)])
    return found


def _hinted(texts: pa.Array) -> list[str | None]:
    """The texts, with None for those that can have no entity."""
    hinted = pc.match_substring_regex(texts, HINT)
    some = iter(texts.filter(hinted).to_pylist())
    return [next(some) if x else None for x in hinted.to_pylist()]


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        known = {entity for text in _hinted(batch.column("text")) if text for _, _, entity in entities(text)}
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in known], pa.string()), pa.array([v for _, v in known], pa.string())], ["kind", "value"])


def _clashing(known: DataFrame, secret: bytes) -> DataFrame:
    """`kind`, `value` and `tries` of the entities whose first surrogate was taken."""
    draw = F.udf(lambda kind, value, tries: surrogate(secret, (kind, value), tries), "string", useArrow=True)
    settled = keep(known.withColumn("tries", F.lit(0)).withColumn("new", draw("kind", "value", "tries")))
    originals = known.select("kind", F.col("value").alias("new"))
    while True:
        # The entity with the fewest tries, then the least one, keeps a surrogate that several have drawn.
        owner = settled.groupBy("kind", "new").agg(F.count("*").alias("n"), F.min_by("value", F.struct(-F.col("tries"), "value")).alias("owner"))
        several = owner.where("n > 1").drop("n")
        lost = settled.join(several, ["kind", "new"]).where("value != owner").select("kind", "value")
        lost = keep(lost.union(settled.join(originals, ["kind", "new"], "left_semi").select("kind", "value")).distinct())
        if lost.isEmpty():
            return settled.where("tries > 0").select("kind", "value", "tries")
        again = settled.join(lost.withColumn("lost", F.lit(1)), ["kind", "value"], "left").withColumn("tries", F.col("tries") + F.coalesce("lost", F.lit(0)))
        settled = keep(again.withColumn("new", F.when(F.col("lost") == 1, draw("kind", "value", "tries")).otherwise(F.col("new"))).drop("lost"))


def with_surrogates(docs: DataFrame, secret: str) -> DataFrame:
    """`docs` with every entity in `text` replaced, and `n_replaced`, how many were.

    Texts without entities, empty and null ones stay as they are. A column n_replaced is replaced. Rows
    need no ids and may repeat; equal texts become equal texts.
    """
    key = hashlib.blake2b(secret.encode(), digest_size=32).digest()
    docs = docs.drop("n_replaced")
    known = keep(docs.select("text").mapInArrow(_listed, "kind string, value string").distinct())
    tries = keep(_clashing(known, key))

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = {(c, *entity) for c, text in zip(batch.column("content").to_pylist(), _hinted(batch.column("text")), strict=True) if text for _, _, entity in entities(text)}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))], ["content", "kind", "value"])

    columns = docs.columns
    docs = docs.withColumn("__content", F.xxhash64("text"))
    schema = docs.select(*columns).withColumn("n_replaced", F.lit(0).cast("long")).schema
    if tries.isEmpty():
        docs = docs.withColumn("__tries", F.lit(None).cast("array<struct<kind:string,value:string,tries:int>>"))
    else:
        of = docs.select(F.col("__content").alias("content"), "text").mapInArrow(mentions, "content long, kind string, value string")
        of = of.distinct().join(tries, ["kind", "value"]).groupBy("content").agg(F.collect_list(F.struct("kind", "value", "tries")).alias("__tries"))
        docs = docs.join(keep(of.withColumnRenamed("content", "__of")), F.col("__content") == F.col("__of"), "left").drop("__of")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, counts = [], []
            for text, hinted, tried in zip(batch.column("text").to_pylist(), _hinted(batch.column("text")), batch.column("__tries").to_pylist(), strict=True):
                found = entities(hinted) if hinted else []
                if found:
                    more = {(x["kind"], x["value"]): x["tries"] for x in tried or ()}
                    parts, at = [], 0
                    for start, end, entity in found:
                        parts += [text[at:start], _dressed(surrogate(key, entity, more.get(entity, 0)), text[start:end], entity[0])]
                        at = end
                    text = "".join(parts) + text[at:]
                texts.append(text)
                counts.append(len(found))
            out = {c: batch.column(c) for c in columns} | {"text": pa.array(texts, batch.column("text").type), "n_replaced": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_arrays([*out.values()], [*out])

    return docs.drop("__content").mapInArrow(rewrite, schema)
