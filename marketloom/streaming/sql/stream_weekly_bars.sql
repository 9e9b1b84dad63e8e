-- uses: daily_bars_upsert as daily_input, weekly_bars
SELECT * FROM weekly_bars
