SELECT {staging_columns} FROM ({silver_rows})
