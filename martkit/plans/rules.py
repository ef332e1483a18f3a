"""Business rules of the mart, as configuration.  Rule order matters: the first
matching rule wins.  Keywords are matched against folded text (upper case, no
accents)."""

from __future__ import annotations

UNKNOWN = "Nao Informado"   # label of a missing or unclassifiable value
UNKNOWN_CODE = "N/I"        # code of a missing value
NETWORK = "REDE"            # segment label of the whole store network

# Product category rules: (keyword, category name, category group).
CATEGORY_RULES = (
    ("MED", "Medicamento", "Saude e Higiene"),
    ("PETISC", "Petisco", "Alimentacao"),
    ("RA", "Racao", "Alimentacao"),
    ("HIG", "Higiene", "Saude e Higiene"),
    ("BRINQ", "Brinquedo", "Bem-estar"),
    ("ACESS", "Acessorio", "Bem-estar"),
    ("SERV", "Servico", "Bem-estar"),
)

# Sales channel rules: (keyword, channel).  WHATS comes before APP on purpose.
CHANNEL_RULES = (
    ("WHATS", "WhatsApp"),
    ("APP", "App"),
    ("SITE", "Site"),
    ("LOJA", "Loja Fisica"),
    ("TEL", "Telefone"),
)

# Channels reported together as the digital group.
DIGITAL_CHANNELS = ("App", "Site")
DIGITAL_GROUP = "Digital"

# Discount flag spellings (trimmed and folded, whole values only).
YES, NO = "Sim", "Nao"
DISCOUNT_SETS = (
    (YES, ("S", "SIM", "1", "X", "TRUE", "V")),
    (NO, ("N", "NAO", "0", "FALSE", "F")),
)

# Store size bands by sales floor in square metres.
SMALL_BELOW = 150      # below: Pequena
MEDIUM_UP_TO = 400     # 150 to 400 inclusive: Media; above: Grande
SIZE_SMALL, SIZE_MEDIUM, SIZE_LARGE = "Pequena", "Media", "Grande"

# Text deleted from store names before matching (a state suffix).
STORE_NAME_STRIP = ("/SC",)

# Calendar labels in Portuguese without accents.
MONTH_NAMES = ("Janeiro", "Fevereiro", "Marco", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro")
WEEKDAY_NAMES = ("Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado", "Domingo")  # Monday first
WEEKEND_YES, WEEKEND_NO = "Sim", "Nao"

# Delivery stages, in process order, with the lag column that measures each.
STAGES = (
    ("pick", "days_to_pick"),
    ("invoice", "days_to_invoice"),
    ("dispatch", "days_to_dispatch"),
    ("deliver", "days_to_deliver"),
)
LAGS = ("days_to_pick", "days_to_invoice", "days_to_dispatch", "days_to_deliver", "days_total")

# An area is served by a dedicated store when some store sends it more than this weight.
DEDICATED_WEIGHT = "0.5"
