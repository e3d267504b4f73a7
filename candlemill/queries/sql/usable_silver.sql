SELECT * FROM ({silver_rows}) WHERE {is_usable}
