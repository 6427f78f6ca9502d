"""ETL jobs that stage CSV sales exports, load the star schema and export data from it."""
