-- uses: resolve_screen_requests, screenable_companies
WITH screens AS (
    SELECT screen_id, least(coalesce(nullif(row_limit, 0), 50), 50) AS top,
        [trim(code, ' ') FOR code IN string_split(filters, ',') IF trim(code, ' ') <> ''] AS codes,
        starts_with(sort_order, '-') AS descends,
        replace(if(descends, sort_order[2:], sort_order), '/', '_') AS field
    FROM resolve_screen_requests
    WHERE is_valid
), tested AS (
    SELECT company_id, ticker,
        [
            if(market_cap >= 200e9, 'cap_mega', ''), if(market_cap > 50e6, 'cap_microover', ''),
            if(debt_eq < 0.7, 'fa_debteq_u0.7', ''), if(debt_eq < 1, 'fa_debteq_u1', ''),
            if(eps_past_5y > 0, 'fa_eps5years_pos', ''), if(roa > 0, 'fa_roa_pos', ''),
            if(country = 'USA', 'geo_usa', ''), if(insider_trans > 0, 'sh_insidertrans_pos', '')
        ] AS passed,
        MAP {
            'company_id': company_id, 'market_cap': market_cap, 'roa': roa, 'roe': roe, 'p_fcf': p_fcf,
            'debt_eq': debt_eq, 'eps_past_5y': eps_past_5y, 'insider_trans': insider_trans,
            'enterprise_value': enterprise_value, 'ebit': ebit, 'working_capital': working_capital,
            'net_tangible_assets': net_tangible_assets, 'trailing_eps': trailing_eps, 'book_value': book_value,
            'earnings_growth': earnings_growth, 'current_price': current_price
        } AS numbers,
        MAP {
            'ticker': ticker, 'company_name': company_name, 'sector': sector, 'sector_key': sector_key,
            'industry': industry, 'country': country
        } AS texts
    FROM screenable_companies
), matches AS (
    SELECT screen_id, top, descends, company_id, ticker, numbers[field] AS number, texts[field] AS text
    FROM screens JOIN tested ON len(codes) > 0 AND list_has_all(passed, codes)
)
SELECT screen_id,
    row_number() OVER (
        PARTITION BY screen_id
        ORDER BY if(descends, -number, number) NULLS LAST, if(descends, NULL, text) NULLS LAST,
            if(descends, text, NULL) DESC NULLS LAST, ticker NULLS LAST, company_id
    ) AS row_position,
    company_id, ticker, count(*) OVER (PARTITION BY screen_id) AS match_count
FROM matches
QUALIFY row_position <= top
