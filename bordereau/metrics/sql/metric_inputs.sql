-- The rows of fact, each with what it adds to every metric in a column named m_<metric>.
SELECT *, 1::BIGINT AS m_transaction_count, wprem AS m_written_premium, prem AS m_earned_premium,
       expo AS m_exposure, wexpo AS m_weighted_exposure,
       tl_paid_indem AS m_total_paid_indemnity, tl_inc_indem AS m_total_incurred_indemnity,
       p_alae AS m_paid_alae, i_alae AS m_incurred_alae,
       tl_paid_ulae AS m_total_paid_ulae, tl_inc_ulae AS m_total_incurred_ulae,
       p_occs::BIGINT AS m_paid_occurrences, i_occs::BIGINT AS m_incurred_occurrences
FROM fact
