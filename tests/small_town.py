"""A synthetic feed small enough to verify by hand, with one example of each edge case."""

from __future__ import annotations

from pathlib import Path

FEED_FILES = {
    # A quoted comma, and an agency without routes.
    "agency.txt": """agency_id,agency_name,agency_url
1,Norte,https://example.org/n
2,"Sul, Oeste",https://example.org/s
3,Sem Linhas,
""",
    # Two Saturday services, of which only one is in the second row.
    "calendar.txt": """service_id,monday,saturday,sunday
U_REG,1,0,0
S_REG,0,1,0
D_REG,0,0,1
S_EXTRA,0,1,0
""",
    # Two fares with the same price.
    "fare_attributes.txt": """fare_id,price,agency_id
F1,4.30,1
F2,4.30,2
F3,15.00,2
""",
    # A duplicate route number, a leading zero, and stale fare IDs.
    "routes.txt": """\
route_id,route_short_name,route_long_name,route_desc,route_type,agency_id,fare_id
R1,610,Circular,,700,1,OLD
R2,610,Noturna,,700,1,
R3,SP10,Parcial,,700,1,
R4,SV20,Variante,,700,2,F1
R5,LECD1,Piloto,,702,2,
R6,007,Executiva,,200,2,
""",
    # Two rules for R3, none for R4, and an unknown fare for R5.
    "fare_rules.txt": """fare_id,route_id
F1,R1
F1,R2
F1,R3
F2,R3
F9,R5
F3,R6
""",
    # A duplicate row, conflicting route types, and a missing route type.
    "itinerario.csv": """servico,tipo_rota
610,regular
610,regular
007,frescao
SV20,brt
SV20,regular
LECD1,
""",
    # T4 has no headsign or service; R4 and R5 have no trips.
    "trips.txt": """trip_id,trip_headsign,direction_id,route_id,service_id
T1,Centro,0,R1,U_REG
T2,Méier,1,R1,S_REG
T3,Praia,0,R2,D_REG
T4,,0,R3,
T5,Aeroporto,0,R6,S_EXTRA
""",
    # Two frequency windows for T1, times past midnight, and no window for T3 to T5.
    "frequencies.txt": """trip_id,start_time,end_time
T1,5:07:59,09:00:00
T1,23:30:00,25:10:00
T2,24:00:00,49:10:59
""",
    # A duplicate stop name, an accented name, and an unserved stop.
    "stops.txt": """stop_id,stop_name,parent_station,platform_code
S1,Méier,,
S2,Centro,,
S3,Centro,S2,A
S4,Praia,,
S5,Garagem,,
""",
    # T1 is a loop, T2 is a loop listed in reverse order, and T9 is missing from trips.txt.
    "stop_times.txt": """trip_id,stop_id,stop_sequence
T1,S1,1
T1,S2,2
T1,S1,3
T2,S3,3
T2,S1,2
T2,S3,1
T3,S1,1
T3,S4,2
T4,S2,1
T9,S4,1
""",
}

EXPECTED_ROW_COUNTS = {
    "consorcio": 3,
    "escala": 4,
    "pontos_de_onibus": 5,
    "tarifa": 3,
    "linha": 8,
    "viagem": 6,
    "pontos_de_parada": 8,
    "tarifa_consorcio": 3,
}


def build_feed_files(overrides: dict[str, str | None] | None = None) -> dict[str, str]:
    """Return the feed files with overrides applied. An override of None omits the file."""
    return {
        name: text
        for name, text in (FEED_FILES | (overrides or {})).items()
        if text is not None
    }


def write_csv_files(
    folder: Path, overrides: dict[str, str | None] | None = None
) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in build_feed_files(overrides).items():
        (folder / name).write_bytes(text.encode())
    return str(folder)
