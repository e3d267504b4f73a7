WITH bars AS ({downloaded_bars})
SELECT {staging_columns} FROM ({indicators_of_bars})
