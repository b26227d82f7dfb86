FROM $history_backfill WHERE ticker = 'ZQVX' AND expiration = '2025-07-18'
