"""Schemas and keys of the input tables.

Column names follow the core banking system: ``nip`` is a staff number, ``cifno`` a customer number
and ``kredit`` the credit side. A ledger row is called a posting.
"""

from collections.abc import Collection, Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POSTING_ORDER = ["trdate", "trtime", "seq_numb"]
LEDGER_KEY = ["tracct", *POSTING_ORDER]
REQUEST_KEY = ["job_id", "nip"]

ORDINAL_DATE_COLUMNS = ("trdate", "treffd")
DOC_TYPE_LENGTH = 3

_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(32, 2)


def _schema(columns: Mapping[str, DataType], required: Collection[str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


# Ledger columns and their types, in storage order.
_LEDGER_COLUMNS = {
    "tracct": _BIGINT,
    "trdate": _INT,
    "trtime": _INT,
    "seq_numb": _BIGINT,
    "trbr": _INT,
    "trdat6": _TEXT,
    "trdorc": _TEXT,
    "trancd": _INT,
    "amt": MONEY,
    "auxtrc": _TEXT,
    "trremk": _TEXT,
    "eftacc": _TEXT,
    "treffd": _INT,
    "treff6": _TEXT,
    "truser": _TEXT,
    "tratyp": _TEXT,
    "trctyp": _TEXT,
    "seq": DecimalType(9, 0),
    "serial": DecimalType(8, 0),
    "tlbds1": _TEXT,
    "tlbds2": _TEXT,
    "debit": MONEY,
    "kredit": MONEY,
    "glsign": _TEXT,
}

# Customer table columns, in storage order. The type defaults to string.
_DEMOGRAPHY_COLUMNS = """
    cifno id_number cfbrnn gelar_sebelum_nama nama_sesuai_id gelar_sesudah_nama nama_lengkap
    id_type id_desc id_issue:date id_exp:date tipe_nasabah tipe_nasabah_desc npwp jenis_kelamin
    tanggal_lahir:date tempat_lahir nama_ibu_kandung status_nikah agama

    alamat_id1 alamat_id2 alamat_id3 alamat_id4 rt_id rw_id
    kelurahan_id kecamatan_id kota_id propinsi_id kodepos_id
    alamat_domisili1 alamat_domisili2 alamat_domisili3 alamat_domisili4 rt_domisili rw_domisili
    kelurahan_domisili kecamatan_domisili kota_domisili propinsi_domisili kodepos_domisili
    alamat_kantor1 alamat_kantor2 alamat_kantor3 alamat_kantor4 rt_kantor rw_kantor
    kelurahan_kantor kecamatan_kantor kota_kantor propinsi_kantor kodepos_kantor alamat_surat

    kewarganegaraan negara kode_pajak prioritas prioritas_pbo prioritas_pbo_contact
    pep pep_jabatan pep_keluarga pep_status_keluarga handphone telp_rumah telp_kantor fax email

    kode_pendidikan pendidikan kode_jenis_pekerjaan jenis_pekerjaan nama_kantor
    kode_bidang_pekerjaan bidang_pekerjaan kode_jabatan jabatan
    kode_penghasilan_per_bulan penghasilan_per_bulan kode_omset_per_bulan omset_per_bulan
    kode_trx_normal_harian trx_normal_harian kode_sumber_penghasilan sumber_penghasilan
    kode_tujuan_buka_rekening tujuan_buka_rekening
    tanggal_buka_cif:date tanggal_maintenance_cif:date
    notes_beneficial_owner notes_ibu_kandung notes_tanggal_lahir

    kode_bidang_usaha bidang_usaha tempat_pendirian tipe_id_corp tipe_id_desc_corp no_id_corp
    tanggal_terbit_corp:date tanggal_kadaluarsa_corp:date
    no_akta_pendirian tanggal_akta_pendirian:date no_akta_perubahan tanggal_akta_perubahan:date
    nama_pengurus_1 jabatan_pengurus_1 telepon_pengurus_1 email_pengurus_1
    nama_pengurus_2 jabatan_pengurus_2 telepon_pengurus_2 email_pengurus_2
    nama_pengurus_3 jabatan_pengurus_3 telepon_pengurus_3 email_pengurus_3

    jumlah_tanggungan:int status_kepemilikan_tempat_tinggal
    nama_lengkap_kontak_darurat nomor_handphone_kontak_darurat
    lama_bekerja_tahun:int lama_bekerja_bulan:int

    kode_pajak_core kode_pendidikan_core pendidikan_core
    kode_jenis_pekerjaan_core jenis_pekerjaan_core kode_bidang_pekerjaan_core bidang_pekerjaan_core
    kode_jabatan_core jabatan_core kode_bidang_usaha_core bidang_usaha_core
    rba_customer rba_customer_ds last_update_atm_crm last_update_mobile last_update_tiering_account
    flag_cif_tunggal cif_induk date_cif_tunggalisasi

    score:int minplafond1y:int estimateplafond1y:int maxplafond1y:int
    minplafond3y:int estimateplafond3y:int maxplafond3y:int
    minplafond5y:int estimateplafond5y:int maxplafond5y:int
    kategori canvasscore bss_agen_alamat bss_agen_latitude bss_agen_longitude
"""


def _parse_columns(listing: str) -> dict[str, DataType]:
    types = {"": _TEXT, "int": _INT, "date": DateType()}
    entries = (entry.partition(":") for entry in listing.split())
    return {name: types[type_name] for name, _, type_name in entries}


LEDGER = _schema(_LEDGER_COLUMNS, required=LEDGER_KEY)

LEDGER_UPSERTS = _schema(
    {"upsert_id": _BIGINT, "written_at": _TIMESTAMP, **_LEDGER_COLUMNS},
    required=["upsert_id", "written_at"],
)

LEDGER_STAGING = _schema(
    {"line_id": _BIGINT}
    | {name: _TEXT for name in _LEDGER_COLUMNS if name not in ("debit", "kredit")},
    required=["line_id"],
)

ACCOUNTS = _schema({"acctno": _BIGINT, "cifno": _TEXT}, required=["acctno"])

DEMOGRAPHY = _schema(_parse_columns(_DEMOGRAPHY_COLUMNS), required=["cifno"])

REQUESTS = _schema(
    {
        "job_id": _BIGINT,
        "nip": _BIGINT,
        "acctno": _BIGINT,
        "start_date": _INT,
        "end_date": _INT,
        "job_status": _TEXT,
        "req_date": _INT,
        "link_download": _TEXT,
        "doc_type": _TEXT,
    },
    required=REQUEST_KEY,
)

REQUEST_FORMS = _schema(
    {"form_id": _BIGINT, "submitted_at": _TIMESTAMP}
    | dict.fromkeys(["nip", "acctno", "start_date", "end_date", "doc_type"], _TEXT),
    required=["form_id", "submitted_at"],
)

REQUEST_UPDATES = _schema(
    {
        "update_id": _BIGINT,
        "updated_at": _TIMESTAMP,
        "job_id": _BIGINT,
        "nip": _BIGINT,
        "set_columns": ArrayType(_TEXT),
        "job_status": _TEXT,
        "link_download": _TEXT,
    },
    required=["update_id", "updated_at", *REQUEST_KEY],
)

TRACK_LOOKUPS = _schema(
    {"lookup_id": _BIGINT, "looked_at": _TIMESTAMP, "job_id": _TEXT},
    required=["lookup_id", "looked_at"],
)

REPORT_FILES = _schema(
    {
        "file_id": _BIGINT,
        "file_name": _TEXT,
        "modified_at": _TIMESTAMP,
        "content": _TEXT,
    },
    required=["file_id", "file_name"],
)

SCHEMAS = {
    "ledger": LEDGER,
    "ledger_upserts": LEDGER_UPSERTS,
    "ledger_staging": LEDGER_STAGING,
    "accounts": ACCOUNTS,
    "demography": DEMOGRAPHY,
    "requests": REQUESTS,
    "request_forms": REQUEST_FORMS,
    "request_updates": REQUEST_UPDATES,
    "track_lookups": TRACK_LOOKUPS,
    "report_files": REPORT_FILES,
}
