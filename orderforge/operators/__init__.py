"""Table jobs: cleansing, normalisation, integrity checks, validation and reports."""
