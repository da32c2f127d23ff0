"""A small edge-case dataset that is as messy as its key constraints allow.

All data is synthetic, including the deliberately malformed files. Values are drawn from short
lists, so nulls, ties, duplicates, boundary cases and skewed keys are common.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from talentlens.schemas import SKILL_QUESTIONS, answer_column

SKILL_NAMES = (
    "Velmora",
    "QRX",
    "QRX Server",
    "qrxmini",
    "Plizo",
    "plizo",
    "PLIZO",
    "Kyr#",
    "Kyr++",
    "Éverzo",
    "éverzo",
    "Everzo",
    "L'Orbek",
    "Y",
    "Nuvok.zd",
    "dat_vex",
    "100%",
    "😀 Grid",
    "ｚen",
    "Unused",
)
ALIASES = {
    "velmora": "Velmora",
    "vlm": "Velmora",
    "langage velmora": "Velmora",
    "qrx": "QRX",
    "qrx server": "QRX Server",
    "qrx server pro": "QRX Server",
    "plizo": "Plizo",
    "kyr#": "Kyr#",
    "kyr++": "Kyr++",
    "éverzo": "Éverzo",
    "l'orbek": "L'Orbek",
    "langage y": "Y",
    "zd": "Zindrel",
    "nuvok.zd": "Nuvok.zd",
    "nuvok zd": "Nuvok.zd",
    "dat_vex": "dat_vex",
    "😀 grid": "😀 Grid",
    ".zov core": "Zov",
    "asp .zov": "Zov",
    "a/b test": "Split",
    "deux  espaces": "Double",
    "tab\tseul": "Tab",
    "jamais": "Never",
}
UNKNOWN_WORDS = (
    "velmoro",
    "velmoar",
    "elmora",
    "everzo",
    "évérzo",
    "qrx serve",
    "plizzzo",
    "trumdum",
    "go",
    "NA",
    "",
    "qrx:",
    "langage yorvel",
    "xqrx serverless",
    "qrx\u00a0server",
    "😀😀 grid",
    "plizo's",
)
COMPANIES = (
    None,
    "",
    " ",
    "SAS",
    "sarl",
    "-",
    "Orvazel Intérim",
    "ORVAZEL-INTÉRIM SAS",
    "Orvazel Interim",
    "Orvazel Interi",
    "Orvazel Intexi sarl",
    " orvazel intérim\u00a0",
    "Orvazle Intérim",
    "Abcdefg",
    "Abcdefh",
    "Abcdefgh",
    "Sas Conseil",
    "Duo sas sas",
    "Duo sas",
    "Duo",
    "É" * 256,
)
SALARY_LABELS = (
    None,
    "",
    "Selon profil",
    "Annuel de 41000.0 Euros à 46000.9 Euros",
    "Annuel de 45000 Euros",
    "Mensuel de 2500,50 Euros à 3000,00 Euros sur 13.5 mois",
    "Horaire de 11.88 Euro à 13.5",
    "Annuel de 81\u202f500\u00a0Euros à\u00a060 000 Euros",
    "45000 euros à 55000 euros",
    "Annuel",
    "Annuel de 2147483647.9 Euros à 2147483648 Euros",
    "MENSUEL de 900 Euros",
    " ",
    "Annuel de 10000 Euros à 500000 Euros",
)
DATES = (
    None,
    "",
    "hier",
    "2025-10-03",
    "2025-02-30T10:00:00Z",
    "2025-10-03T11:54:30.593Z",
    "2025-10",
    "2025-10-03T23:59:59+02:00",
    "2025-10-03T25:00:00",
    "2018-11-04T00:30:00",
    "2024-02-29",
)
SURVEY_SALARIES = (
    None,
    "NA",
    "0",
    "-5",
    "1000",
    "52000",
    "52000",
    "61000.25",
    "61000.26",
    "1.2e5",
    "NaN",
    "85k",
    "52,000",
    "Infinity",
    "1e999",
    "85d",
    "1000000",
    "17084680",
)


class _EdgeCaseGenerator(random.Random):
    def often(self, common_value, alternatives):
        """Return ``common_value`` with probability 1/3, otherwise a random alternative."""
        return common_value if self.random() < 1 / 3 else self.choice(alternatives)

    def spellings(self, limit):
        words = self.choices(
            [*ALIASES, "velmora", "qrx", *UNKNOWN_WORDS], k=self.randint(0, limit)
        )
        return [self.choice([word, word.upper()]) for word in words if word != "jamais"]

    def cell(self):
        items = [
            self.choice(["", " ", "\u00a0\t"]) + word + self.choice(["", "  "])
            for word in self.spellings(4)
        ]
        return ";".join(items) or None

    def offer(self):
        separators = [" ", ", ", "/", "\u00a0", "\r\n", " (", "]. ", "\u2003"]
        description = "".join(
            word + self.choice(separators) for word in self.spellings(7)
        )
        location = {
            "libelle": self.choice([None, "75 - Ville", "75 - VILLE", "", "x" * 256]),
            "commune": self.often(
                "75001", [None, "", "7", "75002", "2A004", "97411", "01053", "48"]
            ),
        }
        return {
            "id": self.often(
                "hot", [None, "", "a", "A", "b", "c", "d", "E1", "E2", "E3", "z" * 51]
            ),
            "intitule": self.choice(
                [None, "", "Expert QRX", "Dev", "😀" * 255, "t" * 256]
            ),
            "description": self.choice(
                [None, description, description, f"server {description}"]
            ),
            "entreprise": self.choice([None, {"nom": self.often("Duo", COMPANIES)}]),
            "lieu_travail": self.choice([None, location, location, location]),
            "salaire": self.choice(
                [None, *[{"libelle": self.choice(SALARY_LABELS)}] * 4]
            ),
            "type_contrat": self.often("CDI", [None, "CDD", "c" * 51]),
            "date_creation": self.choice(DATES),
        }

    def raw_offers(self):
        records, offer = [], self.offer()
        for seq in self.sample(range(-50, 5000), 260):
            offer = self.offer() if self.random() < 0.7 else offer
            if seq % 3 == 0:
                offer = offer | {"id": f"once-{seq}"}
            day = self.choice([0, 0, 1, 8, 15, 15, 23, 30, 31, 45])
            fetched_at = datetime(2025, 10, 1) + timedelta(
                day, self.choice([0, 0, 1, 86399])
            )
            keyword = self.often("données", ["analyste", "web", ""])
            record = {"seq": seq, "fetched_at": fetched_at, "keyword": keyword, **offer}
            records += [record] * self.choice([1, 1, 1, 1, 2, 3])
        self.shuffle(records)
        return records

    def response(self, num_offers):
        api_field_names = {
            "lieu_travail": "lieuTravail",
            "type_contrat": "typeContrat",
            "date_creation": "dateCreation",
        }
        offers = [
            {
                api_field_names.get(key, key): value
                for key, value in self.offer().items()
                if self.random() < 0.9
            }
            for _ in range(num_offers)
        ]
        for offer in offers[::2]:
            offer.update(id=f"landed-{self.randrange(40)}", extra=[1, {"id": "no"}])
        return json.dumps(
            {"resultats": offers}, indent=self.choice([None, 1]), ensure_ascii=False
        )

    def survey_file(self, num_records, missing_columns=()):
        columns = [
            *SKILL_QUESTIONS.values(),
            "ConvertedCompYearly",
            "Country",
            "ResponseId",
            'A "b",\nc',
        ]
        header = [
            col
            for col in self.sample(columns, len(columns))
            if col not in missing_columns
        ]

        def generate_value(col):
            if col in SKILL_QUESTIONS.values():
                return self.choice(["NA", self.cell(), self.cell(), self.cell()])
            if col == "ConvertedCompYearly":
                return self.choice(SURVEY_SALARIES)
            return self.choice(
                [None, "NA", " NA", "a,b", 'dit "oui"', "x\r\ny\n", "C:\\", '"', "7"]
            )

        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        rows = [[generate_value(col) for col in header] for _ in range(num_records)]
        writer.writerows([header, *rows, *rows[:1]])
        return self.choice(["", "\ufeff"]) + buffer.getvalue()

    def landed_files(self):
        updated_aliases = {
            **ALIASES,
            "zd": "Nuvok.zd",
            "trumdum": "Trumdum",
            "GO": "Go",
            "x q": "Xq",
        }
        del updated_aliases["vlm"], updated_aliases["kyr#"]
        files = {
            "offers/b.json": self.response(40),
            "offers/a.json": self.response(40),
            "offers/cut.json": self.response(5)[:-20],
            "offers/trailing.json": self.response(3) + " oups",
            "offers/twice.json": self.response(2) + self.response(2),
            "offers/quotes.json": "{'resultats': [{'id': 'q'}]}",
            "offers/empty.json": "",
            "offers/none.json": '{"message": "Trop de demandes"}',
            "offers/nulls.json": '{"resultats": [null, {}, {"id": "nu", "entreprise": null}]}',
            "survey_latest/one.csv": self.survey_file(30),
            "survey_latest/2019.csv": self.survey_file(
                9, ["ConvertedCompYearly", "LanguageHaveWorkedWith"]
            ),
            "survey_archive/2020/s_2021_1999.csv": self.survey_file(
                25, ["ToolsTechHaveWorkedWith"]
            ),
            "survey_archive/s20210615.csv": self.survey_file(
                9, ["ConvertedCompYearly"]
            ).rstrip(),
            "survey_archive/s_2022.csv": self.survey_file(0, ["Country"]),
            "survey_archive/s_2025.csv": self.survey_file(1),
            "survey_archive/2023/draft.csv": self.survey_file(5),
            "aliases/1.json": '{"old": "Old"}',
            "aliases/2.json": json.dumps(updated_aliases)[:-1] + ', "qrx": "qrx"}',
            "population/1.sql": (
                "-- ('00', 'Essai', 1),\nINSERT INTO departments VALUES\r\n('75', 'Un', 1),\r\n"
                "('97', 'Îles d''Or (sud), large', 700009),\n"
                "('01', 'Ain', NULL),\n('75', 'Deux', 2)\n"
                "ON CONFLICT (dep) DO NOTHING;"
            ),
            "population/2.sql": "  ( '75' , 'Trois' , 3000000 );\n('1', '', 0), -- sans nom\n",
            "categories/1.sql": (
                "UPDATE skills SET category = 'tool' WHERE name IN (\n 'QRX','L''Orbek',\n"
                " 'velmora');\n"
                "-- UPDATE skills SET category = 'no' WHERE name IN ('Y');\n"
                "UPDATE skills SET category = 'ml' WHERE name IN ('QRX', 'a);b', "
                "'Plizo', 'Éverzo');\n"
            ),
            "categories/2.sql": "UPDATE skills SET category = 'l''art' WHERE name IN ('Plizo');",
        }
        return [(path, path.split("/")[0], content) for path, content in files.items()]

    def survey_responses(self):
        responses = [
            {
                "row_id": row_id,
                "survey_year": self.often(2025, [2021, 2022, 2024]),
                "country": self.often("Nord", [None, "NA", "", "Sud"]),
                "years_code": self.choice(
                    [None, "NA", "2", "003", "5", "10", "11", " 4", "9" * 30]
                ),
                "converted_comp_yearly": self.choice(SURVEY_SALARIES),
                **{
                    answer_column(name): self.choice([None, self.cell()])
                    for name in SKILL_QUESTIONS
                },
            }
            for row_id in self.sample(range(-500, 500), 300)
        ]
        return responses + [responses[0] | {"row_id": row_id} for row_id in (-900, 900)]

    def card(self):
        def maybe_omit(markup):
            return self.choice(["", markup, markup, markup, markup])

        def render_captioned_icon(icon, *captions):
            caption = f'<span class="x MuiTypography-bodySmall">{self.choice(captions)}</span>'
            return maybe_omit(f'<svg data-testid="{icon}"><path/></svg>') + maybe_omit(
                caption
            )

        origin = self.choice(
            ["", "", "https://courses.example", "https://other.example"]
        )
        href = f"{origin}/fr/paths/{self.randrange(14)}"
        href += self.choice(["", "", "", "/", "?a=1&amp;b"])
        domain = self.choice(
            ["Data", " Data ", "data", "Systèmes &amp; Réseaux", "Marketing"]
        )
        title = self.choice(["Cours", "Cours <em>d&#x27;été</em>", "&nbsp;", "Autre"])
        return (
            f'<li><a href="{href}">'
            + maybe_omit(f'<span class="MuiTypography-overline">{domain}</span>')
            + maybe_omit(f'<h3 class="MuiTypography-h6 y">{title}</h3>')
            + render_captioned_icon("SchoolIcon", "Palier&nbsp;5", "")
            + render_captioned_icon(
                "TodayIcon", "35 h, 6&nbsp;mois", "12mois", "3 Mois", "99999999999 mois"
            )
            + "</a>"
        )

    def detail_page(self):
        prefixes = [
            "",
            "<strong>Outils</strong> : ",
            "<strong>VOUS DÉCOUVRIREZ QRX</strong>, ",
            "<strong>Au menu : <em>Vlm</em></strong> ; ",
            "<strong>Vous maitriseres ceci :</strong>",
        ]
        tags = self.choice([", ", " ; ", ",&nbsp;"]).join([*self.spellings(5), "Y"])
        preamble = self.choice(["", "<p> </p>", "<p>Un casque</p>", "<p>R, C</p>"])
        aside_type = self.choice(["warning"] * 5 + ["information"])
        return (
            '<!-- <aside data-claire-semantic="warning"><p>Non, non</p></aside> -->'
            f'<aside data-claire-semantic="{aside_type}">{preamble}<p>{self.choice(prefixes)}{tags}</p>'
            "<p>Plizo, Kyr#</p></aside><p>Plan<br><p>Mentions, contact"
        )

    def course_pages(self):
        boilerplate = "<script>var t = '<a href=\"/fr/paths/0\">';</script><a href=/fr/aide>Aide</a>"
        listings = [
            boilerplate + "".join(self.card() for _ in range(30)) for _ in range(3)
        ] + [None, ""]
        slugs = [*map(str, range(11)), "1", "2", None]
        return [
            *(
                (f"list/{index}", "listing", None, html)
                for index, html in enumerate(listings)
            ),
            *(
                (f"page/{9 - n}", "detail", slug, self.detail_page())
                for n, slug in enumerate(slugs)
            ),
            ("a/failed", "detail", "3", None),
        ]

    def job_offer(self, index):
        cutoff = datetime(2025, 6, 30, 12)
        published_at = cutoff + timedelta(
            self.choice([-400, -200, -60, -30, 0, 0, 30, 61])
        )
        published_at += timedelta(microseconds=self.choice([-1, 0, 0, 1]))
        return {
            "id": index * 3,
            "external_id": f"E{index}",
            "title": self.often(
                "Dev", [None, "", "DEV\u00a0", "dev", "Analyste", "t" * 256]
            ),
            "company": self.often("Orvazel Intérim", COMPANIES),
            "location": self.choice([None, "75 - Ville", "75 - VILLE"]),
            "dept_code": self.often(
                "75", [None, "", "01", "2A", "48", "97", "97", "75"]
            ),
            "dept_population": self.choice([None, 0, -1, 160000, 2000000]),
            "salary_min": self.choice(
                [None, 0, 2500, 9999, 10000, 41000, 41001, 2147483647]
            ),
            "salary_max": self.choice([None, 3000, 10000, 46000, 50001, 2147483647]),
            "contract_type": self.choice([None, "CDI", "cdi", "CDD"]),
            "source": self.choice([None, "import"]),
            "published_at": self.choice([None, *[published_at] * 9]),
        }

    def links(self, parent_ids):
        skill_ids = range(0, 2 * len(SKILL_NAMES) - 2, 2)
        pairs = {
            (parent_id, self.often(0, [*skill_ids, 2, 4, 999]))
            for parent_id in parent_ids
            for _ in range(self.choice([0, 1, 2, 3, 5, 8, 40]))
        }
        return sorted(pairs)


def tables():
    """Generate deterministic rows for every table, keyed by table name."""
    generator = _EdgeCaseGenerator(7)
    categories = [None, "unknown", "tool", "tool", "language", "c" * 51]
    survey_stats = [
        (
            skill_id,
            year,
            generator.choice([None, 0, 7, 7, 120]),
            generator.choice([None, 0.0, 50000.5, 12.125]),
        )
        for skill_id in [*range(0, 36, 2), 998]
        for year in generator.sample([2021, 2022, 2024, 2025], 3)
    ]
    trainings = [
        (
            training_id,
            generator.choice([None, "Cours", "Autre", "École"]),
            generator.choice([None, "", "Data", "Écoles"]),
            generator.choice([None, "Palier 5"]),
            generator.choice([None, 6, 6, 12]),
            generator.choice([None, "Campus"]),
            f"https://courses.example/fr/paths/{training_id}",
        )
        for training_id in range(0, 120, 2)
    ]
    return {
        "landed_files": generator.landed_files(),
        "raw_offers": generator.raw_offers(),
        "survey_responses": generator.survey_responses(),
        "course_pages": generator.course_pages(),
        "skill_aliases": list(ALIASES.items()),
        "departments": [
            ("75", "Capitale", 1600000),
            ("01", "L'Ain", 1600000),
            ("2A", "Île", None),
            ("48", "Vide", 0),
        ],
        "skills": [
            (2 * n, name, generator.choice(categories))
            for n, name in enumerate(SKILL_NAMES)
        ],
        "job_offers": [generator.job_offer(index) for index in range(300)],
        "job_offer_skills": generator.links(range(0, 930, 3)),
        "survey_stats": [(index, *row) for index, row in enumerate(survey_stats)],
        "trainings": trainings,
        "training_skills": [
            link for link in generator.links(range(0, 130, 2)) if link[1] not in (8, 10)
        ],
    }
