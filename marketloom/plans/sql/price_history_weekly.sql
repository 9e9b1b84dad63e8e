-- uses: price_history_daily as daily_input, weekly_bars
SELECT * FROM weekly_bars
