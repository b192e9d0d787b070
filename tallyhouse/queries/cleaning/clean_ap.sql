-- uses: clean_ledgers
SELECT * EXCLUDE (ledger) FROM clean_ledgers WHERE ledger = 'AP'
