SELECT symbol, security, gics_sector, gics_sub_industry, date_added, cik, founded FROM companies
