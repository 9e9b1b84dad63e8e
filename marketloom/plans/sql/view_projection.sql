-- uses: screenable_companies
WITH cells AS (
    SELECT company_id, ticker, unnest([
        {'views': [111, 121, 161, 131], 'field_name': 'market_cap', 'num_value': market_cap, 'text_value': NULL},
        ([111, 121, 161, 131], 'current_price', current_price, NULL),
        ([111], 'company_name', NULL, company_name),
        ([111], 'sector', NULL, sector),
        ([111], 'industry', NULL, industry),
        ([111], 'country', NULL, country),
        ([121], 'p_fcf', p_fcf, NULL),
        ([121], 'eps_past_5y', eps_past_5y, NULL),
        ([161], 'roa', roa, NULL),
        ([161], 'roe', roe, NULL),
        ([161], 'debt_eq', debt_eq, NULL),
        ([131], 'insider_trans', insider_trans, NULL)
    ]) AS cell
    FROM screenable_companies
)
SELECT company_id, unnest(cell.views) AS view_code, cell.field_name, ticker, cell.num_value, cell.text_value FROM cells
