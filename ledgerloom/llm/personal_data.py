"""Candidates for names, postal addresses and national phone numbers, with the votes of labelers.

None of these has a sure pattern. Lists of names and street words, and the words
before a candidate, vote on each one as bits. English, German, French and Spanish
are covered; a name that is on no list is found by what stands before it.
"""

from __future__ import annotations

import re
from functools import lru_cache

UPPER, LOWER = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
WORD = rf"[{UPPER}][{UPPER}{LOWER}'’]+"
RUN = re.compile(rf"(?<![\w@.'’-]){WORD}(?:(?:[ -]| [{UPPER}]\. | (?:von|van|de|del|der|la|di|du) ){WORD}){{0,4}}(?![\w@])")
SINGLE = re.compile(WORD)

GIVEN = frozenset("""
james john robert michael william david richard joseph thomas charles christopher daniel matthew anthony steven paul
andrew joshua kenneth kevin brian george timothy ronald edward jason jeffrey ryan jacob gary nicholas eric jonathan
stephen larry justin scott brandon benjamin samuel gregory alexander patrick jack dennis jerry tyler aaron adam nathan
henry peter kyle noah ethan jeremy walter christian keith roger terry austin sean gerald carl dylan harold jordan jesse
bryan lawrence arthur gabriel bruce logan albert oliver harry oscar mary patricia jennifer linda elizabeth barbara susan
jessica sarah karen lisa nancy betty margaret sandra ashley kimberly emily donna michelle carol amanda dorothy melissa
deborah stephanie rebecca sharon laura cynthia kathleen amy angela shirley anna brenda pamela emma nicole helen samantha
katherine christine debra rachel carolyn janet catherine maria heather diane ruth julie olivia joyce virginia victoria
kelly lauren christina joan evelyn judith megan andrea cheryl hannah jacqueline martha gloria teresa sara madison frances
kathryn janice jean alice abigail julia judy sophia charlotte alan alison ian nigel fiona hans peter klaus jürgen wolfgang
uwe günter dieter manfred helmut gerhard bernd heinz stefan andreas markus matthias florian lukas felix jonas leon maximilian
tobias sebastian jens sven ralf holger ursula monika petra sabine renate helga karin brigitte ingrid erika gisela claudia
heike birgit anja katrin silke lena lea johanna greta friedrich ludwig karl otto jean-pierre pierre michel andré philippe
alain jacques bernard marcel rené louis claude françois nicolas julien guillaume antoine mathieu hugo lucas théo marie
jeanne françoise monique nathalie isabelle sylvie sophie céline aurélie camille chloé manon léa élodie hélène émilie josé
antonio manuel francisco juan javier carlos miguel jesús ángel luis fernando rafael pablo sergio jorge alberto diego pedro
enrique ramón raúl álvaro carmen josefa isabel dolores pilar ana cristina lucía mercedes rosario elena paula raquel beatriz
inés rocío alejandro alejandra muhammad mohammed ahmed ali fatima aisha wei yuki hiroshi priya raj ivan olga natasha
""".split())
FAMILY = frozenset("""
smith johnson williams jones garcia miller davis rodriguez martinez hernandez lopez gonzalez wilson anderson taylor moore
jackson martin perez thompson harris sanchez clark ramirez lewis robinson walker allen wright torres nguyen flores adams
nelson baker campbell mitchell carter roberts gomez phillips evans turner diaz parker edwards collins stewart morris murphy
cook rogers morgan peterson cooper reed bailey kelly howard kim cox richardson watson brooks bennett hughes müller schmidt
schneider fischer weber meyer wagner becker schulz hoffmann schäfer koch bauer richter klein wolf schröder neumann schwarz
zimmermann braun krüger hofmann hartmann lange krause lehmann maier köhler herrmann dubois durand leroy moreau laurent
lefebvre michel bertrand roux fournier girard bonnet dupont lambert fontaine rousseau mercier garcía gonzález rodríguez
fernández lópez martínez sánchez pérez gómez martín jiménez ruiz hernández díaz moreno muñoz álvarez romero alonso
gutiérrez navarro domínguez vázquez ramos gil ramírez serrano blanco molina singh kumar patel khan chen wang li zhang
liu yang tanaka suzuki sato ivanov petrov kowalski novak rossi russo ferrari
""".split())
TITLES = frozenset("mr mrs ms miss mister dr prof professor herr herrn frau monsieur madame mme mlle señor señora sr sra".split())
BEFORE_NAMES = frozenset("""name named signed author regards sincerely dear contact attn heiße heisse llamo appelle
liebe lieber grüße cher chère cordialement atentamente querido querida nom nombre recipient patient employee""".split())

NUMBER = re.compile(r"(?<![\w+.,:/-])\(?[0-9][0-9 ()./-]{5,18}[0-9](?![\w-])")
LAYOUT = re.compile(r"\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-]?[0-9]{2}){4}|[6789][0-9]{2}(?: [0-9]{2}){3}|"
                    r"\(?0[0-9]{2,4}\)?[ /-]{1,3}[0-9]{3,8}(?:[ -][0-9]{2,4}){0,3}")
DATE = re.compile(r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}")
BEFORE_PHONES = frozenset("""phone telephone tel call mobile cell fax ring text dial whatsapp telefon telefonnummer handy
mobil rufnummer anrufen téléphone tél portable appelez appeler teléfono móvil llame llamar""".split())

HOUSE = re.compile(r"(?<![\w.,:/-])[0-9]{1,5}[A-Za-z]?(?![\w.:/-]*[0-9])(?!\w)")
STREETS = frozenset("""street st road rd avenue ave boulevard blvd lane ln drive dr court square terrace way close crescent
highway parkway rue allée chemin quai impasse place calle avenida plaza paseo camino carrera straße strasse weg platz
allee gasse""".split())
STREET_ENDS = ("straße", "strasse", "str", "weg", "platz", "allee", "gasse", "damm", "ufer")
PART = (rf"(?:(?:[A-Z]|St|Ste|Dr|Av|Ave|Rd)\.|[{UPPER}][\w'’-]*|de|du|des|la|le|los|las|del|der|den|l['’][\w]+|"
        rf"(?:{'|'.join(sorted(STREETS, key=len, reverse=True))})\b)")
AFTER_HOUSE = re.compile(rf",? {PART}(?: {PART}){{0,5}}")
BEFORE_HOUSE = re.compile(rf"(?<!\w){PART}(?: {PART}){{0,4}},? \Z")
TOWN = re.compile(rf"(?:,? {WORD}(?: {WORD})?)?,?(?: [A-Z]{{2}})? [0-9]{{4,5}}(?![0-9])(?: {WORD})?")
BEFORE_ADDRESSES = frozenset("""address live lives living resides residing ship deliver anschrift adresse wohnhaft wohnt
wohne habite domicilié dirección domicilio vive vivo""".split())

#: For each kind, how often each labeler is expected to vote for real cases and for others, in the order of the votes,
#: and which labelers can make a candidate count at all.
LABELERS = {"name": ((.6, .4, .25, .4, .7), (.02, .02, .01, .01, .3), 0b01111),
            "address": ((.9, .4, .5, .9), (.01, .02, .1, .8), 0b0011),
            "national_phone": ((.7, .7, .6, .9), (.002, .02, .1, .4), 0b0011)}


@lru_cache(100_000)
def plain(word: str) -> str:
    """A word in lower case and without the signs around it."""
    return word.strip(".,:;=()\"'-!").lower()


def words_before(text: str, first: int) -> list[str]:
    """The last two words before a place, as plain words."""
    return [plain(word) for word in text[max(0, first - 32):first].split()[-2:]]


def packed(*votes: bool) -> int:
    return sum(bool(vote) << k for k, vote in enumerate(votes))


def names(text: str):
    for match in RUN.finditer(text):
        word = match[0]
        if word.isalpha():  # most runs are one word, with nothing to leave out
            lead, word = words_before(text, match.start()), word.lower()
            yield match.span(), ((word in GIVEN) | (word in FAMILY) << 1 | (lead[-1:] != [] and lead[-1] in TITLES) << 2
                                 | (not BEFORE_NAMES.isdisjoint(lead)) << 3)
            continue
        words = [(word[0].lower(), word.start(), word.end()) for word in SINGLE.finditer(text, *match.span())]
        lead = words_before(text, match.start())
        # titles and greetings that begin the run stand before the name, as do words before a known given name
        known = next((k for k, word in enumerate(words) if word[0] in GIVEN), None)
        skip = known or 0
        if known is None:
            while skip < len(words) - 1 and (words[skip][0] in TITLES or words[skip][0] in BEFORE_NAMES):
                skip += 1
        lead = [*lead, *(word[0] for word in words[:skip])][-2:]
        words = words[skip:]
        yield (words[0][1], words[-1][2]), packed(
            known is not None, words[-1][0] in FAMILY, lead and lead[-1] in TITLES,
            not BEFORE_NAMES.isdisjoint(lead), len(words) > 1)


def addresses(text: str):
    end = 0
    for house in HOUSE.finditer(text):
        if house.start() < end:
            continue
        after = AFTER_HOUSE.match(text, house.end())
        start = max(end, house.start() - 60)
        before = BEFORE_HOUSE.search(text[start:house.start()])
        found = []
        for first, last, part in ((house.start(), after and after.end(), after),
                                  (before and start + before.start(), house.end(), before)):
            if part:
                words = [word.strip(".,").lower() for word in part[0].split()]
                street = any(word in STREETS or word.endswith(STREET_ENDS) for word in words) and len("".join(words)) > 5
                town = TOWN.match(text, last)
                found.append((packed(street, not BEFORE_ADDRESSES.isdisjoint(words_before(text, first)), town,
                                     len(house[0]) < 5), first, town.end() if town else last))
        if found:
            votes, first, end = max(found, key=lambda one: (one[0] & 3).bit_count())
            yield (first, end), votes


def national_phones(text: str):
    for match in NUMBER.finditer(text):
        value = match[0]
        digits = sum(c.isdigit() for c in value)
        if 7 <= digits <= 12 and not DATE.match(value):
            yield match.span(), packed(not BEFORE_PHONES.isdisjoint(words_before(text, match.start())),
                                       LAYOUT.fullmatch(value), value[0] in "0(", digits < len(value))


FINDERS = {"name": names, "address": addresses, "national_phone": national_phones}
