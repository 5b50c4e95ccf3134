"""Replacing personal data and secrets by keyed surrogates of the same type and format.

The same entity gets the same surrogate in every document, and different
entities get different ones, so references between texts survive.

* Numbers, addresses and keys: the characters that vary are read as one number
  and permuted with a key within all strings of the same shape. A permutation
  can't collide. Card numbers stay valid, or invalid, under the check digit.
* Names are found by form and context: after a title, or as capitalised words in
  running text. Each of a name's words is then replaced wherever the text has it,
  so that a surname alone still points to the same person. A given name becomes
  one of the same gender and script, a surname one of the same script and, where
  surnames show it, gender. Names that meet another one of their text are drawn
  again, so people of one text stay apart; in different texts two of many
  thousand surnames can meet.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import string
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.llm.work import slices

#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): """Alice Amelia Anna Barbara Beatrice Camille Carmen Caroline Catherine Charlotte Claire Clara Diana Eleanor Elena Elizabeth Emily Emma Eva Florence
    Grace Hannah Helen Ingrid Isabel Jane Jennifer Julia Karen Laura Linda Lucia Margaret Maria Marie Martha Mary Nora Olga Olivia Patricia Rachel Rosa
    Ruth Sarah Sofia Sophie Susan Teresa Victoria""".split(),
    ("latin", "m"): """Adam Albert Alexander Andrew Anthony Arthur Benjamin Carlos Charles Christopher Daniel David Edward Eric Felix Francis Frank George Hans Harry
    Henry Hugo Ivan Jack James Jean John Jonas Joseph Karl Leo Louis Lukas Marco Martin Michael Nicholas Oliver Oscar Patrick Paul Peter Pierre Richard
    Robert Samuel Simon Thomas Victor William""".split(),
    ("cyrillic", "f"): "Алина Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Ксения Лариса Людмила Мария Наталья Нина Ольга Полина Светлана Татьяна Юлия".split(),
    ("cyrillic", "m"): "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Игорь Илья Константин Максим Михаил Никита Николай Олег Павел Сергей Юрий".split(),
    ("greek", "f"): "Άννα Βασιλική Ελένη Ειρήνη Ευαγγελία Κατερίνα Μαρία Παναγιώτα Σοφία Χριστίνα".split(),
    ("greek", "m"): "Αλέξανδρος Ανδρέας Γιώργος Γιάννης Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Σπύρος".split(),
}
_GENDER = {name: group for group, names in GIVEN_NAMES.items() for name in names}
#: How women's given names end where a name is not listed, and surnames that only women bear.
_FEMALE_GIVEN = re.compile(r"(?:a|ie|ine|elle|ette|lyn|ly|cy|beth|ice|а|я|α|η|ά|ή)$")
_FEMALE_SURNAME = re.compile(r"(?:[oe]va|skaya|[оеё]ва|ина|ая|ου|ού|άκη)$")
#: Surnames are put together from a beginning, a middle and an end, by script and gender.
_ENGLISH = (
    """Ald Arn Ash Bar Beck Ben Birk Brad Bram Brock Burn Cald Carl Chad Clay Cran Dal Den Dun East Ed Ell Fair Farn Glad Graf Hal Ham Hart Has Hay Holl
    Hunt Kel Ken Kim Kirk Lang Leigh Lin Lock Mar Mel Mid Mill Nor Oak Old Pem Pen Ray Red Rock Ros Ruth Sand Shel Stan Thorn Wal War Wes Whit Win""".split(),
    ["", "er", "en", "ing", "el", "is"],
    "bourne brook bury by combe cott dale den don field ford gate ham hurst land ley low man more shaw stead thorpe ton wick wood worth".split(),
)
_SLAVIC = "Alexandr Anton Bogdan Bulgak Denis Filat Fyodor Gerasim Ivan Kirill Kuznets Lavrent Maxim Mikhail Nikit Osip Pavl Rodion Semyon Stepan Tikhon Yakovl Yegor Zakhar".split()
_RUSSIAN = "Александр Антон Афанас Богдан Булгак Гавр Герасим Денис Захар Иван Кирилл Кузнец Лаврент Максим Никит Осип Павл Родион Семён Степан Тихон Филат Фёдор Яковл".split()
_GREEK = "Αλεξ Αναγνωστ Αντων Βασιλ Γεωργ Γρηγορ Δημητρ Θεοδωρ Ιωανν Κωνσταντιν Μιχαηλ Νικολ Παπαδ Παυλ Πετρ Στεφαν Χριστοδουλ".split()
SURNAMES = {
    ("latin", "m"): _ENGLISH,
    ("latin", "f"): (_SLAVIC, ["", "enk", "ch", "ts"], ["ova"]),
    ("cyrillic", "m"): (_RUSSIAN, ["", "енк", "ч", "ц"], ["ов"]),
    ("cyrillic", "f"): (_RUSSIAN, ["", "енк", "ч", "ц"], ["ова"]),
    ("greek", "m"): (_GREEK, [""], ["όπουλος", "ίδης", "άκης"]),
    ("greek", "f"): (_GREEK, [""], ["οπούλου", "ίδου", "άκη"]),
}

# Letters with two cases of Latin, Greek and Cyrillic names.
_LETTERS = [c for c in map(chr, [*range(0x41, 0x180), *range(0x386, 0x3CF), *range(0x400, 0x460)]) if c.isalpha() and c.isupper() != c.islower() and c not in "ªºŉ"]
_UPPER, _LOWER = ("".join(c for c in _LETTERS if c.isupper() == upper) for upper in (True, False))
_REST = rf"(?:['’][{_UPPER}])?[{_LOWER}][{_UPPER}{_LOWER}]*(?:-[{_UPPER}][{_LOWER}]+)*"
_WORDS = re.compile(rf"[{_UPPER}](?<![\w'’].){_REST}")
#: Capitalised words in a row, with the initials and particles that may stand between the words of a name.
_RUNS = re.compile(
    rf"[{_UPPER}](?<![\w'’].){_REST}"
    rf"(?: (?:(?:[{_UPPER}]\.|van|von|vom|zu|de|der|den|del|della|di|da|dos|du|la|le|el|al|bin|ibn) ){{0,3}}[{_UPPER}]{_REST})*"
)
_TITLES = frozenset(
    """mr mrs ms miss mister dr prof professor sir lord lady dame herr herrn frau monsieur madame mme mlle señor señora señorita sr sra srta don doña
    signor signora doctor doktor docteur г-н г-жа господин госпожа""".split()
)
#: Capitalised words that are no part of a person's name: sentence openers, calendar, places, institutions and works.
_NO_NAMES = frozenset(
    """a about after all also although an and another any are as at because before but by can did do does during each even every few finally recently originally actually usually generally currently eventually unfortunately additionally similarly first for from
    had has have he her here his how however i if in indeed instead is it its last later many maybe meanwhile more most my near new next no not now of on once
    one only or other our over perhaps several she since so some soon still such than that the their then there these they this those though through thus to
    today tomorrow tonight two under until was we were what when where whether which while who whose why with without yesterday yet you your
    au aussi aux avec ce cette ces chez comme dans de des donc du elle elles en et hier il ils je la le les leur lors mais nous on ou par pas pour quand que
    qui sa sans ses si son sous sur un une vous
    aber als am an auch auf aus bei beim bis da das dem den denn der des die dies diese dieser doch durch ein eine einem einen einer er es für gegen gestern
    heute ich ihr im in ist man mit nach nicht noch nun nur ob oder ohne seit sich sie sind so um und uns unter vom von vor war was weil wenn wer wie wir wo
    zu zum zur
    al antes así aunque ayer como con cuando del desde después donde el ella ellos entre era es esa ese esta este hay hoy la las lo los más muy ni no nos o
    para pero por porque que se según ser si sin sobre su sus también tras una uno y ya yo
    monday tuesday wednesday thursday friday saturday sunday january february march april may june july august september october november december
    montag dienstag mittwoch donnerstag freitag samstag sonntag januar februar märz mai juni juli oktober dezember spring summer autumn winter christmas easter
    north south east west northern southern eastern western central upper lower great greater grand old san santa saint st los las fort port mount lake cape
    river island islands valley bay beach bridge hill hills park garden gardens square street road avenue lane city town county state states province district
    region republic kingdom union united american british english french german spanish italian european russian chinese japanese indian african asian latin
    america europe africa asia australia england france germany spain italy russia china japan india canada mexico london paris berlin madrid rome york
    angeles francisco zealand korea arabia ocean sea mountains world war nations
    university college school institute academy department ministry office agency bureau board commission committee council court congress senate parliament
    party government bank company corporation corp inc ltd llc group holdings association society foundation federation league club team church museum
    library hospital hotel station airport press times post journal magazine news radio television award prize cup olympic games festival day week month year
    act law bill article section chapter part figure table appendix volume edition license licence public general common creative commons apache foundation
    software hardware windows linux google microsoft apple amazon facebook twitter java python machine data web internet computer science research
    president prime minister king queen prince princess pope captain general colonel major officer director manager chief executive secretary judge
    black white red blue green golden silver high supreme royal national international federal holy good happy dear best real free home star""".split()
)
_DETERMINERS = frozenset("the a an this that these those our your its der die das dem den des ein eine einen einem einer le la les un une el los las lo una il lo gli i".split())
_ENDINGS = ("ing", "tion", "tions", "ment", "ness", "ung", "heit", "keit", "ción", "mente")

_HEX = "0-9A-Fa-f"
PATTERNS = {
    "email": r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+\b",
    "password": r"(?<=password=)\S+",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"\b(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{32,64}\b",
    "ipv6": rf"(?<![\w:.])(?=[{_HEX}:]*\d)(?:(?:[{_HEX}]{{1,4}}:){{7}}[{_HEX}]{{1,4}}|(?:[{_HEX}]{{1,4}}(?::[{_HEX}]{{1,4}}){{0,6}})?::(?:[{_HEX}]{{1,4}}(?::[{_HEX}]{{1,4}}){{0,6}})?)(?![\w:])",
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b",
    "iban": r"\b[A-Z]{2}\d{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})\b",
    "card": r"\b(?:\d{4}[ -]?){3}\d{4}\b",
    # Numbers of the United States, Brazil, Russia, France, Germany, Spain, Britain, Italy and China.
    "national_id": r"\b(?:\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}|\d{3}-\d{3}-\d{3} \d{2}|[12] ?\d{2} ?(?:0[1-9]|1[0-2]) ?\d[\dAB] ?\d{3} ?\d{3}(?: ?\d{2})?|\d{2} \d{3} \d{3} \d{3}"
    r"|(?:\d{8}|[XYZ]\d{7})-?[A-HJ-NP-TV-Z]|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|[A-Z]{6}\d{2}[A-Z]\d{2}[A-Z]\d{3}[A-Z]|\d{6}(?:19|20)\d{2}(?:0[1-9]|1[0-2])\d{5}[\dX])\b",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}\b"
    r"|(?<![\w.])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b"
    r"|(?<![\w.,:/-])\(?0\d{1,5}\)?(?:[ /.-]{1,3}\d{2,4}){2,5}\b|(?<![\w.,:/-])\(?0\d{2,4}\)?[ /-]{1,3}\d{5,9}\b|(?<![\w.,:/-])0\d{9,10}\b|(?<![\w.,:/-])[6-9]\d{2}(?: \d{2}){3}\b",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: All of them have one of these characters (K for access keys without digits); the search keeps to the words around.
_SIGN = re.compile(r"[\d@=K]")
_GROUPS = re.compile(r"\S*+(?:\s(?:[^\s\d@=]*+[\d@=]|[A-Z]{1,4}\b)\S*+)*+")
_SETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def name_words(text: str) -> dict[str, bool]:
    """The words of all personal names that the text shows by their form and context, and whether each is a given name."""
    found: dict[str, bool] = {}

    def add(name: list[str]) -> None:
        for i, word in enumerate(name):
            found.setdefault(word, word in _GENDER or i == 0 and len(name) > 1)

    plain: set[str] | None = None
    common = lambda word: word.lower() in _NO_NAMES
    for m in _RUNS.finditer(text):
        start = m.start()
        before = text[max(0, start - 12) : start].split(" ")
        last = before[-2] if len(before) > 1 and not before[-1] else ""
        titled = last.rstrip(".").lower() in _TITLES
        if not titled and " " not in m[0]:
            continue
        words = _WORDS.findall(m[0])
        while words and words[0].lower() in _TITLES:
            titled, words = True, words[1:]
        if titled:
            add(list(itertools.takewhile(lambda w: not common(w), words)))
            continue
        given = next((i for i, word in enumerate(words[:-1]) if word in _GENDER and not common(words[i + 1])), None)
        if given is not None:
            add([words[given], *itertools.takewhile(lambda w: not common(w), words[given + 1 :])])
            continue
        own = list(itertools.dropwhile(common, words))
        if not 2 <= len(own) <= 4 or len(set(own)) < len(own) or own[0].endswith(_ENDINGS) or any(map(common, own)):
            continue
        if len(own) == len(words) and last in _DETERMINERS:
            continue
        plain = set(text.split()) if plain is None else plain
        if own[0].lower() not in plain:
            add(own)
    return found


def _places(text: str) -> Iterator[tuple[int, int]]:
    """The stretches of whole words that can hold entities other than names."""
    end = 0
    while sign := _SIGN.search(text, end):
        # One word more to the left, for groups of letters that begin a number.
        start = text.rfind(" ", end, max(text.rfind(" ", end, sign.start()), end)) + 1 or end
        end = _GROUPS.match(text, sign.start()).end()
        yield start, end


class Surrogates:
    """Keyed replacements."""

    def __init__(self, key: bytes):
        self.key = key

    def _hash(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=self.key, digest_size=16).digest())

    def permuted(self, value: int, size: int, purpose: str) -> int:
        """A keyed permutation of the numbers below ``size``: a Feistel network, repeated until it lands inside."""
        half = max(1, -(-(size - 1).bit_length() // 2))
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(6):
                left, right = right, left ^ (self._hash(purpose, size, turn, right) & mask)
            value = left << half | right
            if value < size:
                return value

    def reshaped(self, text: str, purpose: str, alphabets: tuple[str, ...] = _SETS) -> str:
        """Another string of the same shape: digits for digits, letters for letters."""
        sets = [next((a for a in alphabets if c in a), c) for c in text]
        value, size = 0, 1
        for c, letters in zip(text, sets):
            value, size = value * len(letters) + letters.index(c), size * len(letters)
        shape = purpose + "".join(letters[0] if len(letters) > 1 else c for c, letters in zip(text, sets))
        value, out = self.permuted(value, size, shape) if size > 1 else 0, []
        for letters in reversed(sets):
            value, at = divmod(value, len(letters))
            out.append(letters[at])
        return "".join(reversed(out))

    def renamed(self, names: dict[str, bool]) -> dict[str, str]:
        """Another name for each of a text's names: none of those that it has, and no two alike."""
        out: dict[str, str] = {}
        taken = {name.lower() for name in names}
        for name in sorted(names):
            for turn in itertools.count():
                # Where the names of a kind run out, two or more are joined.
                new = "-".join(self.drawn_name(name, names[name], turn, part) for part in range(1 + name.count("-") + turn // 20))
                if new.lower() not in taken and name.lower() not in new.lower():
                    break
            taken.add(new.lower())
            out[name] = new
        return out

    def drawn_name(self, name: str, given: bool, turn: int, part: int) -> str:
        """A name of the same script, kind and gender, drawn by the key."""
        script = "latin" if name[0] < "\u0180" else "greek" if name[0] < "\u0400" else "cyrillic"
        draw = self._hash("name", name, turn, part)
        if given:
            _, gender = _GENDER.get(name) or (script, "f" if _FEMALE_GIVEN.search(name) else "m")
            names = GIVEN_NAMES[script, gender]
            return names[draw % len(names)]
        word = ""
        for parts in SURNAMES[script, "f" if _FEMALE_SURNAME.search(name) else "m"]:
            draw, at = divmod(draw, len(parts))
            word += parts[at]
        return word

    def replace(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, host = text.partition("@")
            name, _, ending = host.rpartition(".")
            return f"{self.reshaped(local, host)}@{self.reshaped(name, 'host')}.{ending}"
        if kind == "ip":
            number = self.permuted(sum(int(part) << 8 * i for i, part in enumerate(text.split("."))), 1 << 32, "ip")
            return ".".join(str(number >> 8 * i & 255) for i in range(4))
        if kind == "access_key":
            return text[:4] + self.reshaped(text[4:], kind, (string.digits + string.ascii_uppercase,))
        if kind == "secret":
            return self.reshaped(text, kind, ("0123456789abcdef",))
        if kind == "card":
            valid, text = luhn(text), self.reshaped(text, kind)
            while luhn(text) != valid:
                text = self.reshaped(text, kind)
            return text
        if kind == "phone":
            country = re.match(r"\+\d+|\(?0+|1(?=[ .-])|", text)[0]
            return country + self.reshaped(text[len(country) :], country)
        if kind == "ipv6":
            try:
                return str(IPv6Address(self.permuted(int(IPv6Address(text)), 1 << 128, kind)))
            except AddressValueError:
                return text
        if kind == "iban":
            if iban_rest(text) == 1:
                body = self.reshaped(text[4:], text[:2])
                return f"{text[:2]}{98 - iban_rest(text[:2] + '00' + body):02}{body}"
            other = self.reshaped(text[2:], text[:2] + "?")
            while iban_rest(text[:2] + other) == 1:
                other = self.reshaped(other, text[:2] + "?")
            return text[:2] + other
        return self.reshaped(text, kind)

    def cleaned(self, text: str) -> tuple[str, int]:
        """The text with all entities replaced, and their number."""
        parts, end, count = [], 0, 0
        names = self.renamed(name_words(text))
        for start, stop in _places(text):
            part, n = _ANY.subn(lambda m: self.replace(m.lastgroup, m[0]), text[start:stop])
            parts += text[end:start], part
            end, count = stop, count + n
        text = "".join([*parts, text[end:]])
        if not names:
            return text, count

        def renamed(m: re.Match) -> str:
            nonlocal count
            new = _WORDS.sub(lambda word: names.get(word[0], word[0]), m[0])
            count += any(word in names for word in _WORDS.findall(m[0]))
            return new

        return _RUNS.sub(renamed, text), count


def iban_rest(iban: str) -> int:
    """The rest that a bank account number's check digits leave; 1 if they are right."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def luhn(card: str) -> bool:
    """Whether a card number's check digit is right."""
    digits = [int(c) for c in card if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def replace_entities(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Whole texts with their entities replaced: the id, the text and ``n_replaced``.

    One row per input row. Null texts stay null with 0 replacements. The same key
    gives the same surrogates in every run.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    surrogates = Surrogates(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            done = [(None, 0) if text is None else surrogates.cleaned(text) for text in batch.column(1).to_pylist()]
            texts, counts = zip(*done)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["id", "text", "n_replaced"])

    result = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string, n_replaced bigint")
    return result.withColumnsRenamed({"id": id_column, "text": text_column})


def document_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with surrogates for personal data; the key is for demonstration."""
    return replace_entities(spark.read.parquet(f"{tables}/documents.parquet"), b"demonstration key")
